"""Regex rules for detecting credentials, based on the formats published by their issuers."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A credential pattern. ``secret_group`` must end the match and needs at least ``min_length`` characters to count."""

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s{1,4}[A-Za-z0-9+/=]{16,}+)*+",
    ),
    SecretRule("age_key", r"AGE-SECRET-KEY-1[0-9A-Z]{58}"),
    SecretRule("json_web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer_header", r"(?i)\bbearer ([a-z0-9._~+/-]{20,}=*)", secret_group=1
    ),
    SecretRule(
        "basic_header",
        r"(?i)\bauthorization: basic ([a-z0-9+/]{12,}=*)",
        secret_group=1,
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]{1,64}:([^\s:/@]{3,128})(?=@)", secret_group=1
    ),
    SecretRule("aws_session_key", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule(
        "aws_secret_key",
        r"""(?i)secret_access_key["']? *[:=] *["']?([a-z0-9+/]{40})""",
        secret_group=1,
    ),
    SecretRule(
        "azure_storage_key", r"AccountKey=([A-Za-z0-9+/]{86}==)", secret_group=1
    ),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("google_client_secret", r"\bGOCSPX-[\w-]{28}"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("github_scoped_token", r"\bgithub_pat_\w{82}"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("sendgrid_key", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("hugging_face_token", r"\bhf_[A-Za-z]{34}"),
)

SECRET_RULES = GENERIC_RULES + FORMAT_RULES
