"""Run a corpus job from the command line: python -m tillbook.llm JOB DATA_DIR [--out-dir OUT_DIR]."""

from tillbook.cli import main
from tillbook.llm import jobs

main(modules=[jobs])
