"""Streaming jobs that maintain a deduplicated quote archive and the latest quotes per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.numbers import finite_or_null
from tickloom.operators.cleaning import QUOTE_DEDUP_KEYS
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.workspace import cached, cached_on_disk
from tickloom.sinks.table import StoredTable
from tickloom.streaming.job import IncrementalMergeJob, StreamingJob

_QUOTE_SCHEMA = (
    "symbol string, feed string, ts timestamp, ask double, bid double, volume double"
)
_LATEST_QUOTE_SCHEMA = (
    "symbol string, feed string, seq bigint, ts timestamp, ask double, bid double,"
    " tick_count bigint"
)


class QuoteArchiveJob(IncrementalMergeJob):
    """Archives each quote exactly once, regardless of late arrival or duplicate delivery.

    Each batch is deduplicated against the matching archive slots, and only new quotes are appended.
    """

    _COLUMNS = QUOTE_DEDUP_KEYS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._archive = self._log("quotes", _QUOTE_SCHEMA, F.col("ts"), lambda df: df)

    def read(self) -> DataFrame:
        return self._archive.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_cols = {
            "bid": finite_or_null("bid"),
            "volume": finite_or_null("volume"),
        }
        quotes_df = (
            filter_usable_ticks(batch_df)
            .select(*QUOTE_DEDUP_KEYS)
            .withColumns(cleaned_cols)
        )
        if self._archive.is_empty:
            self._archive.append(quotes_df.distinct(), batch_id)
        else:
            with cached_on_disk(quotes_df):
                self._archive.append(self._new_quotes(quotes_df), batch_id)

    def _new_quotes(self, quotes_df: DataFrame) -> DataFrame:
        """Return the distinct quotes that are not yet archived. Evaluates `quotes_df` twice."""
        archived_df = self._archive.read(self._archive.slots_of(quotes_df))
        flagged_df = quotes_df.withColumn("is_known", F.lit(False))
        flagged_df = flagged_df.unionByName(
            archived_df.withColumn("is_known", F.lit(True))
        )
        deduped_df = flagged_df.groupBy(*quotes_df.columns).agg(
            F.bool_or("is_known").alias("is_known")
        )
        return deduped_df.filter("NOT is_known").drop("is_known")


class LatestQuotesJob(StreamingJob):
    """Maintains the latest quote and the tick count for each (symbol, feed) key.

    A streaming aggregation holds one row per key, so a late tick cannot overwrite a newer quote.
    Updated rows are upserted into the stored table.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 4):
        super().__init__(spark, folder)
        self._shards = shards
        schema = f"{_LATEST_QUOTE_SCHEMA}, shard int"
        settings = {"shards": shards}
        self._quotes = StoredTable(spark, f"{folder}/quotes", schema, "shard", settings)

    def read(self) -> DataFrame:
        return self._quotes.read().drop("shard")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        quote = F.struct("seq", "ts", "ask", finite_or_null("bid").alias("bid"))
        grouped = filter_usable_ticks(stream_df).groupBy("symbol", "feed")
        latest_df = grouped.agg(
            F.max_by(quote, F.struct("ts", F.bitwise_not("seq"))).alias("quote"),
            F.count("*").alias("tick_count"),
        )
        shard = F.pmod(F.hash("symbol"), F.lit(self._shards)).alias("shard")
        output_df = latest_df.select("symbol", "feed", "quote.*", "tick_count", shard)
        return output_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        # Repartition first: Spark cannot cache rows that retain the aggregation state's sort order.
        with cached(batch_df.repartition(self._shards, "shard")) as updates_df:
            shards = self._quotes.partitions_of(updates_df)
            existing_df = self._quotes.read(shards)
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key])
                for key in ("symbol", "feed")
            ]
            unchanged_df = existing_df.join(updates_df, join_condition, "left_anti")
            self._quotes.replace(shards, unchanged_df.unionByName(updates_df))
