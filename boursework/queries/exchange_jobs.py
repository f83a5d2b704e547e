"""Queries that run the document collection import and export jobs and return their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boursework.folders import new_temp_path
from boursework.operators.common.batches import union_batches
from boursework.plans import exchange
from boursework.sources import stored
from boursework.sources.document_files import DocumentFolder
from boursework.sources.documents import COLLECTIONS
from boursework.sources.inputs import FINANCIALS, NEWS, OHLCV, PRICES, read_table
from boursework.sources.store import Store


def collection_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices, news and financials after a document export and import round trip."""
    store = Store.scratch(spark)
    export_path = new_temp_path(spark)
    history = (
        read_table(spark, data_dir, table) for table in (PRICES, NEWS, FINANCIALS)
    )
    exchange.export_history(export_path, *history, compress=True)
    exchange.import_history(store, export_path)
    return union_batches(*map(store.read, stored.IMPORTED_TABLES.values())).drop(
        "summary"
    )


HISTORY_DOCUMENTS_SQL = """
WITH history AS (
    SELECT 'prices' AS collection, seq AS id, * EXCLUDE (seq, fetched_at)
        REPLACE (ts - to_microseconds((epoch_us(ts) % 1000 + 1000) % 1000) AS ts)
    FROM prices
    UNION ALL BY NAME
    SELECT 'news' AS collection, news_id AS id, * EXCLUDE (news_id, stored_at) FROM news
    UNION ALL BY NAME
    SELECT 'idx_' || year || if(period = 'quarterly', '_q1', '') AS collection, record_id AS id,
        * EXCLUDE (record_id, stored_at)
    FROM financials
)
SELECT collection, printf('%024x', (id + (1::HUGEINT << 63))::UBIGINT) AS object_id,
    * EXCLUDE (collection, id)
FROM history
"""


def period_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar and article count documents published by the May and June 2025 runs."""
    export_path = new_temp_path(spark)
    prices = read_table(spark, data_dir, PRICES)
    news = read_table(spark, data_dir, NEWS)
    for as_of in (date(2025, 5, 1), date(2025, 6, 1)):
        exchange.publish_periods(export_path, prices, news, as_of)
    folder = DocumentFolder(spark, export_path)
    documents = union_batches(
        *(
            folder.published(COLLECTIONS[name])
            for name in exchange.PUBLISHED_COLLECTIONS
        )
    )
    columns = ["collection", "period", "ticker", *OHLCV, "article_count", "document"]
    return documents.fillna({"ticker": ""}).select(*columns)
