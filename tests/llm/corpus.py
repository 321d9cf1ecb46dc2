"""Helpers for small test corpora. All texts, addresses, numbers and toxic words are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.llm.frames import BROADCAST_ROWS_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "count",
    "node",
    "root",
    "label",
    "spans",
    "rank",
    "tokens",
    "block",
    "offset",
    "col",
    "fingerprint",
    "plan",
    "_stays",
    "_spans",
    "_mix",
    "_plan",
    "_leaks",
    "_key_hash",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
_VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words with Zipf-like frequencies, in eight-word sentences."""
    words = random.Random(seed).choices(_VOCABULARY, _WEIGHTS, k=n_words)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark, texts: Iterable, ids: Iterable | None = None, sources=None
) -> DataFrame:
    texts = list(texts)
    ids = list(range(len(texts)) if ids is None else ids)
    columns = [ids, texts, sources or ["web"] * len(texts)]
    return spark.createDataFrame(pa.table(columns, schema=_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_unchanged(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node id in each node's connected component. Node ids start at 0."""
    edges, root = list(edges), list(range(n_nodes))
    while any(root[a] != root[b] for a, b in edges):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root
