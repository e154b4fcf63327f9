from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import create_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows
from tests.running import Results
from tillbook.llm import jobs
from tillbook.llm.merkle import FIELDS, MerkleTree, compute_root_from_proof, leaf_digest

# Group sizes cover a single leaf, a full set of siblings, a trailing node without siblings, and multiple blocks.
GROUP_SIZES = {
    None: 1,
    "": 8,
    "de": 9,
    "en": 300,
    "😀": 65,
    "￮": 2,
    **{f"x{i}": 1 for i in range(5)},
}
ROWS = [
    *[
        (7 * n % size, "web", lang, n, f"Text {n}")
        for lang, size in GROUP_SIZES.items()
        for n in range(size)
    ],
    *[(doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_ROWS],
    *[(5000, "hot", "fr", 0, "Copy")] * 200,
]
CASES = {
    "all": (ROWS, 8),
    "narrow": (ROWS[:30], 3),
    "one row": (ROWS[:1], 8),
    "lone leaves": ([row for row in ROWS if (row[2] or "x").startswith("x")][-5:], 8),
}


def _create_documents_df(spark, rows: list[tuple]):
    conflicting_cols = {
        name: lit("own")
        for name in (
            "group",
            "node",
            "position",
            "path",
            "proof",
            "leaf",
            "key",
            "serial",
        )
    }
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return create_df(spark, rows, schema).withColumns(conflicting_cols)


def _manifest_entries(table) -> list[tuple]:
    rows = [
        row | {"proof": [tuple(level.values()) for level in row["proof"]]}
        for row in table.to_pylist()
    ]
    return sort_rows(row.values() for row in rows)


@pytest.fixture(scope="module")
def manifests(spark, small_dir):
    def build_manifest(rows: list[tuple], fanout: int):
        return MerkleTree.build(
            _create_documents_df(spark, rows).repartition(3), fanout=fanout
        ).manifest()

    cases = {
        name: partial(build_manifest, *case)
        for name, case in (CASES | {"empty": ([], 8)}).items()
    }
    return Results(cases | {"job": partial(jobs.dataset_manifest, spark, small_dir)})


@pytest.mark.parametrize("name", CASES)
def test_manifest_matches_brute_force(manifests, name):
    assert _manifest_entries(manifests.table(name)) == sort_rows(
        brute_force.merkle_manifest(*CASES[name])
    )


def test_empty_input_has_no_root_or_manifest_entries(spark, manifests):
    assert manifests.table("empty").num_rows == 0
    assert MerkleTree.build(_create_documents_df(spark, [])).root() is None
    with pytest.raises(ValueError, match="fanout"):
        MerkleTree.build(_create_documents_df(spark, []), fanout=1)


def test_audit_flags_only_modified_and_missing_rows(spark):
    rows = [(doc_id, "web", "en", 1, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "ab", "de", 1, "c")
    ]
    changes = {
        rows[0]: (900, "web", "en", 1, ""),
        rows[6]: (905, "web", "en", 2, rows[6][4]),
        rows[-1]: (1, "a", "bde", 1, "c"),
        rows[2]: None,
    }
    received_rows = [changes.get(row, row) for row in rows if changes.get(row, row)] + [
        (77, "web", "en", 1, "added")
    ]
    tree = MerkleTree.build(_create_documents_df(spark, rows))
    audit_entries = tree.audit(_create_documents_df(spark, received_rows)).collect()

    assert len(audit_entries) == len(rows) and {
        entry.root for entry in audit_entries
    } == {tree.root()}
    assert {entry.leaf for entry in audit_entries if not entry.verified} == set(
        map(brute_force.merkle_leaf, changes)
    )
    entries_by_id = {entry.doc_id: entry for entry in audit_entries}
    digest = brute_force.merkle_leaf(changes[rows[0]])
    for level in entries_by_id[900].proof:
        digest = brute_force.sha256(level.before, digest, level.after)
    assert (entries_by_id[900].folded_root, entries_by_id[902].folded_root) == (
        digest,
        None,
    )


def test_job_proofs_verify_every_document_against_root(spark, manifests, small_dir):
    docs_df = jobs.read_table(spark, "documents", small_dir)
    assert _manifest_entries(manifests.table("job")) == sort_rows(
        brute_force.merkle_manifest(docs_df.select(*FIELDS).collect())
    )
    joined_df = docs_df.join(
        spark.createDataFrame(manifests.table("job")).drop("lang"), "doc_id"
    )
    assert (
        joined_df.filter(
            compute_root_from_proof(leaf_digest(), col("proof")) == col("root")
        ).count()
        == docs_df.count()
    )
