"""Synthetic labelled findings to bootstrap training until manually reviewed ones are available.

Random credentials in common formats, and harmless strings that cause false positives in scanners,
are inserted into passages from the corpus. None of them is a real credential.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bounded import lottery, select_within_budget
from tillroll.llm.secret_candidates import (
    BASE62,
    CONTEXT_CHARS,
    TOKEN_FORMATS,
    Finding,
    find_candidates,
)

_HEX = "0123456789abcdef"
_SECRET_NAMES = (
    "password passwd db_password secret client_secret token auth_token api_key".split()
)
_HASH_NAMES = "commit checksum digest etag hash integrity md5 revision sha1 sha256 trace_id".split()
_PLACEHOLDERS = (
    """<{}> ${{{}}} your_{}_here replace-with-{} example_{} os.environ[{}] config.{}
get_{}() changeme redacted xxxxxxxxxxxxxxxxxxxx ********""".split()
)
_ASSIGNMENT_TEMPLATES = ("{}={}", '{} = "{}"', "{}: {}", '"{}": "{}"', "{}='{}'")
_PATHS = {
    True: (".env", "config/production.yml", "deploy/credentials", "src/settings.py"),
    False: ("README.md", "docs/example.md", "package-lock.json", "src/settings.py"),
}


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_assignment(rng: random.Random, names: list[str], value: str) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice((name, name, name.upper())), value
    )


def _generate_secrets(rng: random.Random) -> Iterator[str]:
    """Yield synthetic secrets of each kind."""
    for prefix, alphabet, length in rng.sample(TOKEN_FORMATS, 4):
        token = prefix + _random_string(rng, alphabet, length)
        yield rng.choice((token, token, _random_assignment(rng, _SECRET_NAMES, token)))
    yield _random_assignment(
        rng, _SECRET_NAMES, _random_string(rng, _HEX, *range(12, 65))
    )
    yield _random_assignment(
        rng, _SECRET_NAMES, _random_string(rng, BASE62 + "+/", 24, 32, 40, 64)
    )
    yield _random_assignment(
        rng, _SECRET_NAMES, _random_string(rng, BASE62 + "!#$%&*", *range(8, 21))
    )
    yield f"postgres://app:{_random_string(rng, BASE62, *range(8, 25))}@db.example.com/app"
    jwt = ".".join(_random_string(rng, BASE62 + "_-", 33, 43, 90) for _ in range(3))
    pem_body = "\n".join(
        _random_string(rng, BASE62 + "+/", 64) for _ in range(rng.randint(2, 6))
    )
    private_key = f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----"
    yield rng.choice((f"Bearer eyJ{jwt}", private_key))


def _generate_hard_negatives(rng: random.Random, passage: str) -> Iterator[str]:
    """Yield one example of each kind of harmless string that resembles a secret."""
    words = re.findall(r"[a-z]{2,}", passage) or [
        "request",
        "handler",
        "default",
        "factory",
    ]

    def random_identifier(separator: str, case_fn) -> str:
        parts, min_length = [], rng.randint(16, 28)
        while len(separator.join(parts)) < min_length:
            parts.append(case_fn(rng.choice(words)))
        return separator.join(parts)

    digest = rng.choice(
        (
            _random_string(rng, _HEX, 32, 40, 64),
            _random_string(rng, BASE62 + "+/", 43) + "=",
        )
    )
    yield _random_assignment(rng, _HASH_NAMES, digest)
    yield rng.choice(("", "commit ")) + _random_string(rng, _HEX, 32, 40, 64)
    yield str(uuid.UUID(int=rng.getrandbits(128), version=4))
    yield _random_string(rng, string.digits, *range(16, 21))
    yield _random_assignment(
        rng, _SECRET_NAMES, rng.choice(_PLACEHOLDERS).format(rng.choice(_SECRET_NAMES))
    )
    yield rng.choice((str.lower, str.capitalize))(random_identifier("", str.lower))
    yield random_identifier("", rng.choice((str.upper, str.upper, str.title)))
    yield random_identifier(rng.choice("_-/"), rng.choice((str.lower, str.upper)))
    prefix, _, length = rng.choice(TOKEN_FORMATS)
    masked_token = prefix + (rng.choice(("X", "x", "0", "EXAMPLE")) * length)[:length]
    yield rng.choice(
        (masked_token, _random_assignment(rng, _SECRET_NAMES, masked_token))
    )


def generate_synthetic_findings(
    docs: DataFrame, num_passages: int = 400, seed: int = 0
) -> DataFrame:
    """Generate 18 labelled findings, half of them secrets, for each of ``num_passages`` passages.

    Passages are sampled from ``docs`` only to supply context and vocabulary from the corpus. If
    there are none, the findings are generated without surrounding text.
    """
    sample = select_within_budget(docs, lottery("doc_id"), num_passages)
    passage = F.substring("text", F.length("text") / 2, 16 * CONTEXT_CHARS)
    texts = sorted(text for (text,) in sample.select(passage).collect() if text) or [""]
    rng, rows = random.Random(seed), []
    for i in range(num_passages):
        text = texts[i % len(texts)]
        words = text.split()
        for is_secret, examples in (
            (True, _generate_secrets(rng)),
            (False, _generate_hard_negatives(rng, text)),
        ):
            for example in examples:
                insert_at = rng.randint(0, len(words))
                before = " ".join([*words[:insert_at], ""])
                after = " ".join(["", *words[insert_at:]])
                path = rng.choice(
                    ("", "", rng.choice(_PATHS[is_secret != (rng.random() < 0.2)]))
                )
                for _, start, end in find_candidates(example):
                    span = len(before) + start, len(before) + end
                    finding = Finding.at(before + example + after, *span, path)
                    rows.append({**finding._asdict(), "is_secret": is_secret})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
