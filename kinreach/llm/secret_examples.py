"""Synthetic labelled findings for bootstrapping a secret scanner until reviewed findings are available.

All values are randomly generated in the published formats of credentials and common false positives. None is a real
secret.
"""

import random
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinreach.llm.frames import create_literal_df
from kinreach.llm.secret_features import COMMON_WORDS

_HEX = "0123456789abcdef"
_BASE36_UPPER = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

_SECRET_NAMES = "password passwd DB_PASSWORD pwd secret app_secret token auth_token api_key apiKey ACCESS_KEY".split()
_NON_SECRET_NAMES = "commit sha256 md5 hash checksum digest integrity etag uuid request_id version build revision".split()
_SECRET_KEYWORDS = "password passphrase pass secret token key credentials authorization Bearer basic".split()
_PATHS = [
    "",
    "",
    "",
    "crawl",
    "src/app/client.py",
    "lib/db.js",
    "config/production.yml",
    ".env",
    "deploy/settings.ini",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.py",
    "package-lock.json",
    "go.sum",
]
_ASSIGNMENT_FORMATS = [
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    ('="', '"'),
    (' = "', '"'),
    (" = '", "'"),
    ('": "', '",'),
]


def generate_synthetic_findings(
    spark: SparkSession, rows_per_case: int = 250, seed: int = 0
) -> DataFrame:
    """Generate ``rows_per_case`` labelled findings for each listed combination of value type and context.

    The result has the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """
    gen = _ExampleGenerator(seed)
    secret_ctx, non_secret_ctx, neutral_ctx = (
        gen.assigned_to(names) for names in (_SECRET_NAMES, _NON_SECRET_NAMES, None)
    )
    cases = [
        (True, gen.vendor_key, [gen.prose, gen.prose, secret_ctx, neutral_ctx]),
        (True, gen.random_key, [secret_ctx, secret_ctx, secret_ctx, gen.login]),
        (True, gen.password, [secret_ctx, gen.login]),
        (False, gen.random_key, [non_secret_ctx, gen.prose]),
        (False, gen.placeholder, [secret_ctx, secret_ctx, gen.prose]),
        (False, gen.identifier, [secret_ctx, neutral_ctx, gen.prose]),
        (False, gen.number_or_address, [non_secret_ctx, neutral_ctx, gen.prose]),
        (False, gen.long_word, [gen.prose, neutral_ctx]),
        (True, gen.password, [gen.mention]),
        (False, gen.plain_word, [gen.mention, gen.mention, gen.mention]),
        (False, gen.identifier, [gen.mention]),
        (False, gen.number_or_address, [gen.mention]),
    ]
    rows = [
        (make_value(), *make_context(), gen.path(is_secret), is_secret)
        for is_secret, make_value, context_factories in cases
        for make_context in context_factories
        for _ in range(rows_per_case)
    ]
    return create_literal_df(
        spark,
        rows,
        "value string, before string, after string, path string, is_secret boolean",
    )


class _ExampleGenerator(random.Random):
    def text(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def vendor_key(self) -> str:
        factories = [
            lambda: self.choice(["AKIA", "ASIA"]) + self.text(_BASE36_UPPER, 16),
            lambda: "AKIA" + self.text(string.ascii_uppercase + "27", 16),
            lambda: self.choice(["ghp_", "gho_", "npm_", "hf_"])
            + self.text(_BASE62, 34, 36),
            lambda: self.choice(["sk_live_", "sk-", "glpat-", "AIza"])
            + self.text(_BASE62, 20, 24, 35, 48),
            lambda: f"xoxb-{self.text(string.digits, 12)}-{self.text(_BASE62, 24)}",
            lambda: f"eyJ{self.text(_BASE62, 33)}.eyJ{self.text(_BASE62, 60, 120)}.{self.text(_BASE62, 43)}",
            lambda: f"-----BEGIN PRIVATE KEY-----\n{self.text(_BASE64, 64, 256)}\n-----END PRIVATE KEY-----",
        ]
        return self.choice(factories)()

    def random_key(self) -> str:
        return self.text(
            self.choice([_HEX, _HEX, _BASE62, _BASE64, _BASE36_UPPER]),
            *range(16, 25),
            32,
            32,
            40,
            40,
            64,
        )

    def password(self) -> str:
        word_based = (
            self.syllables(2, 4).capitalize()
            + self.text(string.digits, 1, 2, 4)
            + self.text("!#$%*", 0, 1)
        )
        return self.choice([word_based, self.text(_BASE62 + "!#$%*@", *range(8, 21))])

    def placeholder(self) -> str:
        words = [
            self.choice(["your", "insert", "example", "replace", "dummy"]),
            *self.sample(COMMON_WORDS, 2),
            "here",
        ]
        filler = self.choice("xX*0") * self.randint(8, 36)
        name = self.choice("_-").join(words[: self.randint(2, 4)])
        return self.choice(
            [
                name,
                name.upper(),
                f"${name.upper()}",
                filler,
                self.choice(["ghp_", "sk-"]) + filler,
            ]
        )

    def identifier(self) -> str:
        words = self.sample(COMMON_WORDS, self.randint(1, 5))
        camel = (
            words[0]
            + "".join(word.capitalize() for word in words[1:])
            + self.text(string.digits, 0, 0, 1, 2)
        )
        joined = self.choice("__./").join(words)
        return self.choice(
            [camel, camel, joined, joined, joined.upper(), words[0].capitalize()]
        )

    def number_or_address(self) -> str:
        factories = [
            lambda: self.text(string.digits, 6, 10, 13, 16, 16, 19),
            lambda: "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12)),
            lambda: self.choice(".-").join(
                str(self.randrange(2000)) for _ in range(self.randint(3, 5))
            ),
            lambda: f"{self.syllables(1, 3)}{self.randrange(100)}.{self.choice(COMMON_WORDS)}.com",
            lambda: f"{self.syllables(2, 3)}.{self.randrange(100)}@{self.syllables(2, 3)}.org",
            lambda: f"{self.choice(COMMON_WORDS)}-{self.randrange(20)}.{self.randrange(20)}-linux-x86_64.tar.gz",
        ]
        return self.choice(factories)()

    def long_word(self) -> str:
        word = self.syllables(4, 12)
        return self.choice(
            [word, word.upper(), word.upper(), word + self.syllables(2, 4).capitalize()]
        )

    def plain_word(self) -> str:
        word = self.choice(
            [
                self.syllables(2, 4),
                self.choice(COMMON_WORDS) + self.choice(["s", "ed", "ing", "able"]),
            ]
        )
        word = self.choice(
            [
                word,
                word,
                word,
                word.capitalize(),
                word.upper(),
                f"{word}-{self.syllables(1, 2)}",
            ]
        )
        return word + self.choice(["", "", "", ".", ".", "!", "?", "!!", "..."])

    def syllables(self, min_count: int, max_count: int) -> str:
        consonants = "bcdfghklmnprstwz" + "hnrst" * 3
        count = self.randint(min_count, max_count)
        return "".join(
            self.text(consonants, 1, 1, 2, 3, 4) + self.text("aeeiou", 1, 1, 2)
            for _ in range(count)
        )

    def prose(self) -> tuple[str, str]:
        before, after = (
            " ".join(self.syllables(1, 2) for _ in range(2)) for _ in range(2)
        )
        return f"{before} ", self.choice([" ", ". ", "\n"]) + after

    def login(self) -> tuple[str, str]:
        return (
            self.choice(
                [
                    "Authorization: Bearer ",
                    f"postgres://{self.syllables(2, 3)}:",
                    "the password is ",
                ]
            ),
            "\n",
        )

    def mention(self) -> tuple[str, str]:
        before, after = self.prose()
        return (
            before + self.choice(_SECRET_KEYWORDS) + self.choice([" ", " is "]),
            after,
        )

    def assigned_to(self, names: list[str] | None) -> Callable[[], tuple[str, str]]:
        def make_context() -> tuple[str, str]:
            (before, after), (opening, closing) = self.prose(), self.choice(
                _ASSIGNMENT_FORMATS
            )
            return (
                before
                + (self.choice(names) if names else self.syllables(1, 3))
                + opening,
                closing + after,
            )

        return make_context

    def path(self, is_secret: bool) -> str:
        return self.choice(
            _SAMPLE_PATHS if self.random() < (0.1 if is_secret else 0.3) else _PATHS
        )
