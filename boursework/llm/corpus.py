"""Table schemas and the document join key for a text corpus."""

import os
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from boursework.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text have the same key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
