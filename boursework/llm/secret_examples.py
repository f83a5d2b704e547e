"""Synthetic labelled findings to train on until manually reviewed findings are available.

No value is real: each is randomly generated to resemble a credential or a common false positive.
"""

import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from boursework.llm.secret_candidates import DICTIONARY
from boursework.operators.common.rowwise import flat_map_rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_WORDS = sorted(DICTIONARY)

_SECRET_NAMES = (
    "token api_key apiKey secret password db_password client_secret access_token auth_token "
    "secret_access_key pwd Authorization"
).split()
_NON_SECRET_NAMES = (
    "commit sha256 checksum etag request_id uuid integrity order build token_id key_fingerprint "
    "public_key password_hash name class color data"
).split()
_KEY_PREFIXES = "ghp_ gho_ glpat- xoxb- sk_live_ sk- AIza".split()
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/run.sh",
    "src/client.py",
    "crawl",
    "",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings, about half of them secrets. Deterministic for a given seed."""

    def generate_row(row_id: int) -> Iterator[tuple]:
        yield _FindingGenerator(f"{seed} {row_id}").finding()

    ids_df = spark.range(count, numPartitions=2)
    return flat_map_rows(
        ids_df, generate_row, ["id"], FINDINGS_SCHEMA, keep=["id"]
    ).drop("id")


class _FindingGenerator:
    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)

    def finding(self) -> tuple[str, str, str, str, bool]:
        is_secret = self._pick(True, False)
        value, (before, after), paths = (
            self._secret() if is_secret else self._false_alarm()
        )
        before = f"{self._prose()} {before}"
        after = f"{after} {self._prose()}"
        if self._random.random() < 0.1:
            before, after = before.upper(), after.upper()
        return value, before, after, self._pick(*paths), is_secret

    def _secret(self) -> tuple[str, tuple[str, str], tuple[str, ...]]:
        assignment_context = self._assignment(_SECRET_NAMES)
        paths = _PRODUCTION_PATHS + _SAMPLE_PATHS[:1]
        inline_context = (
            self._pick("Bearer ", "my api key is ", "use the token ", "--password "),
            "",
        )
        return self._pick(
            (self._random_value(), assignment_context, paths),
            (
                self._random_value(),
                self._pick(assignment_context, inline_context),
                paths,
            ),
            (self._issued_key(), self._pick(assignment_context, ("", "")), paths),
            (
                self._password(),
                self._pick(assignment_context, assignment_context, self._address()),
                _PRODUCTION_PATHS,
            ),
        )

    def _false_alarm(self) -> tuple[str, tuple[str, str], tuple[str, ...]]:
        secret_context = self._assignment(_SECRET_NAMES)
        non_secret_context = self._assignment(_NON_SECRET_NAMES)
        paths = _PRODUCTION_PATHS + _SAMPLE_PATHS
        empty_context = ("", "")
        return self._pick(
            (self._random_value(), non_secret_context, paths),
            (
                self._pick(self._random_value(), self._text(string.digits, 16, 19)),
                empty_context,
                paths,
            ),
            (
                self._identifier(),
                self._pick(secret_context, non_secret_context, empty_context),
                paths,
            ),
            (
                self._placeholder(),
                self._pick(secret_context, secret_context, self._address()),
                paths,
            ),
            (
                self._pick(self._identifier(), self._word()),
                self._pick(secret_context, empty_context),
                paths,
            ),
            (
                self._pick(*_WORDS) + self._pick("123", "1234", "_1"),
                secret_context,
                _SAMPLE_PATHS,
            ),
        )

    def _random_value(self) -> str:
        return self._pick(
            self._text(_HEX, 32, 40, 64),
            self._text(_HEX.upper(), 32, 40, 64),
            self._text(_ALPHANUMERIC, 20, 24, 32, 48),
            self._text(_BASE64, 27, 43, 87) + "=",
            str(uuid.UUID(int=self._random.getrandbits(128))),
        )

    def _issued_key(self) -> str:
        pem_boundary = "-----{} PRIVATE KEY-----"
        return self._pick(
            self._pick(*_KEY_PREFIXES) + self._text(_ALPHANUMERIC, 20, 24, 36, 48),
            "AKIA" + self._text(string.ascii_uppercase + "234567", 16),
            "eyJ"
            + ".".join(self._text(_ALPHANUMERIC + "-_", 33, 43, 90) for _ in range(3)),
            "\n".join(
                [
                    pem_boundary.format("BEGIN"),
                    self._text(_BASE64, 64, 800),
                    pem_boundary.format("END"),
                ]
            ),
        )

    def _password(self) -> str:
        return self._pick(
            self._text(_ALPHANUMERIC + "!#$%^&*", 8, 10, 12, 16, 20),
            self._word().title()
            + self._text(string.digits, 2, 3, 4)
            + self._pick("", "!", "#"),
        )

    def _identifier(self) -> str:
        parts = [
            self._pick(self._word(), self._pick(*_WORDS))
            for _ in range(self._pick(3, 4, 5))
        ]
        return self._pick(
            "".join(map(str.title, parts)) + self._pick("", "", "V2", "64"),
            self._pick(*"_-/.").join(parts) + self._pick("", "", "-2024", "_v1"),
            "_".join(parts).upper(),
        )

    def _placeholder(self) -> str:
        name = self._pick(*_SECRET_NAMES)
        template = self._pick(
            "your_{}_here", "<{}>", "${{{}}}", "os.environ[{}]", "get_{}()"
        )
        sequential_chars = self._pick(
            string.ascii_lowercase, string.digits * 3, _HEX * 2
        )
        return self._pick(
            self._pick(*"xX*0.") * self._pick(8, 16, 32, 40),
            self._pick(*_KEY_PREFIXES, "AKIA")
            + self._pick(*"xX0") * self._pick(16, 36),
            template.format(name),
            f"YOUR_{name.upper()}",
            sequential_chars[: self._pick(10, 16, 26)],
        )

    def _assignment(self, names: list[str]) -> tuple[str, str]:
        quote = self._pick('"', '"', "'", "")
        return self._pick(*names) + self._pick(" = ", "=", ": ", '": ') + quote, quote

    def _address(self) -> tuple[str, str]:
        return (
            f"{self._pick('postgres', 'https', 'redis')}://{self._word()}:",
            "@db.example",
        )

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self._pick(0, 2, 6)))

    def _word(self) -> str:
        syllables = range(self._random.randint(2, 6))
        return "".join(
            self._pick(*"bcdfghlmnprstw") + self._pick(*"aeiou") for _ in syllables
        )

    def _text(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._random.choices(alphabet, k=self._pick(*lengths)))

    def _pick(self, *options):
        return self._random.choice(options)
