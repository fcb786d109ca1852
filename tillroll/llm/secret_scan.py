"""Detect and redact credentials, using a random forest to filter out false positives.

Broad regex patterns find candidates. A random forest trained on labelled findings then classifies
each by its length, character transitions, dictionary coverage, document path and context words.
Scanning is a single pass with no shuffle, and a candidate's text never leaves the task that
found it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import map_texts
from tillroll.llm.bounded import broadcast_if_small, lottery, select_within_budget
from tillroll.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    get_doc_key,
    doc_join_condition,
)
from tillroll.llm.secret_candidates import PATTERNS, Finding, Lexicon, find_candidates
from tillroll.llm.words import extract_substrings
from tillroll.session import scratch_folder

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class SecretModel:
    """A lexicon for feature extraction and a random forest for classifying findings."""

    lexicon: Lexicon
    forest: RandomForestClassificationModel


def train(
    findings: DataFrame,
    training_chars: int = 5_000_000,
    num_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    The model is fitted on a sample of whole findings with at most ``training_chars`` characters in
    total. Null strings are treated as empty, and unlabelled and duplicate rows are dropped. The
    sample must contain both classes.
    """
    fields = [F.coalesce(name, F.lit("")).alias(name) for name in Finding._fields]
    labelled = (
        findings.select(*fields, F.col("is_secret").cast("boolean")).dropna().distinct()
    )
    num_chars = F.length(F.concat_ws(" ", *Finding._fields))
    sample = select_within_budget(
        labelled, lottery(*labelled.columns), training_chars, num_chars
    )
    rows = sorted(sample.collect())
    examples = [Finding(*row[:-1]) for row in rows]
    labels = [row.is_secret for row in rows]
    if len(set(labels)) < 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not."
        )

    lexicon = Lexicon(examples, labels)
    table = pa.table(
        {"features": list(map(lexicon.features, examples)), "label": labels}
    )
    # The fitted forest depends on partitioning, so keep the small sample in a single partition.
    train_df = findings.sparkSession.createDataFrame(table).coalesce(1)
    ml_columns = {
        "features": array_to_vector("features"),
        "label": F.col("label").cast("double"),
    }
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    # Save and reload to drop the training summary: it references the session, which cannot always
    # be serialized to executors.
    with scratch_folder(findings.sparkSession) as model_path:
        classifier.fit(train_df.withColumns(ml_columns)).save(model_path)
        return SecretModel(lexicon, RandomForestClassificationModel.load(model_path))


def scan(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate with its ``probability`` and ``is_secret`` prediction.

    Rows also include the document key, the pattern ``kind``, and ``start`` and ``end`` as 0-based
    code point offsets. ``path`` names the column holding the document's path; nulls are treated as
    empty paths. A probability equal to ``threshold`` counts as a secret. Null and empty texts have
    no candidates, and duplicate rows are reported separately.
    """
    lexicon = model.lexicon

    def extract_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        has_match = np.column_stack(
            [
                pc.match_substring_regex(batch["text"], pattern)
                for pattern in PATTERNS.values()
            ]
        )
        for row_index in np.flatnonzero(has_match.any(axis=1)):
            text = batch["text"][row_index].as_py()
            doc_path = batch["path"][row_index].as_py()
            for kind, start, end in find_candidates(
                text, compress(PATTERNS, has_match[row_index])
            ):
                yield get_doc_key(batch, row_index) | {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "features": lexicon.features(
                        Finding.at(text, start, end, doc_path)
                    ),
                }

    path_expr = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    candidates = map_texts(
        select_with_doc_key(docs, path_expr.alias("path")),
        extract_candidates,
        f"{DOC_KEY_SCHEMA}, kind string, start int, end int, features array<double>",
    )
    predictions = model.forest.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    findings = predictions.select(*DOC_KEY_COLUMNS, "kind", "start", "end", probability)
    return findings.withColumn("is_secret", F.col("probability") >= threshold)


def redact(
    docs: DataFrame, report: DataFrame, replacement: str = REDACTION
) -> DataFrame:
    """Replace each secret in a :func:`scan` report, preserving all rows and columns of ``docs``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    secrets = report.filter("is_secret").groupBy(*DOC_KEY_COLUMNS).agg(spans)
    secrets = broadcast_if_small(secrets, F.size("spans"))
    text, spans = docs["text"], secrets["spans"]
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    non_secret_parts = extract_substrings(text, starts, ends)
    redacted = F.when(spans.isNull(), text).otherwise(
        F.array_join(non_secret_parts, replacement)
    )
    columns = [
        redacted.alias(name) if name == "text" else docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
    ]
    return docs.join(secrets, doc_join_condition(secrets, docs), "left").select(
        *columns
    )
