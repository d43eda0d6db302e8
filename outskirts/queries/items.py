"""Frequent-item and sampling queries over the stored streams. Each port is a separate stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators import comparison, frequent, sampling
from outskirts.plans.scratch import materialize, releases_scratch
from outskirts.queries import sql_parts as sql
from outskirts.queries.settings import FINE_TARGET, PREFIX_LENGTH, SAMPLE_SIZE, TARGET
from outskirts.sources.tables import load_items, load_table

_PORT_KEYS = ["port"]
_PORT_DAY_KEYS = ["port", "day"]
_PHI = sql.double(TARGET.phi)


@releases_scratch
def first_n_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 80% of each stream, numbered in arrival order."""
    items = load_items(spark, folder, "port")
    prefix_lengths = frequent.stream_lengths(items, _PORT_KEYS).withColumn(
        "n", F.expr(PREFIX_LENGTH)
    )
    return frequent.first_n(items, prefix_lengths, _PORT_KEYS).select(
        "port", "arrival_no", "seq", "item"
    )


FIRST_N_ITEMS_SQL = f"""
    SELECT port, row_number() OVER (PARTITION BY port ORDER BY seq) AS arrival_no, seq, item FROM {sql.ITEMS}
    QUALIFY arrival_no <= (4 * count(*) OVER (PARTITION BY port) + 4) // 5"""


@releases_scratch
def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact count of each item per stream."""
    return frequent.item_counts(load_items(spark, folder, "port"), _PORT_KEYS)


ITEM_COUNTS_SQL = (
    f"SELECT port, item, count(*) AS item_count FROM {sql.ITEMS} GROUP BY ALL"
)


@releases_scratch
def frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stream's exact frequent items with their relative frequencies."""
    frequent_df = frequent.frequent_items(
        load_items(spark, folder, "port"), TARGET.phi, _PORT_KEYS
    )
    return frequent_df.selectExpr(
        "port", "item", "item_count", "item_count / n AS item_share"
    )


FREQUENT_ITEMS_SQL = f"""
    SELECT port, item, item_count, item_count / n AS item_share
    FROM (SELECT *, sum(item_count) OVER (PARTITION BY port) AS n FROM ({ITEM_COUNTS_SQL}))
    WHERE item_count >= {_PHI} * n"""


@releases_scratch
def distinct_item_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stream's distinct item count, to help choose between exact counting and sampling."""
    return frequent.histogram_size_estimate(
        load_items(spark, folder, "port"), _PORT_KEYS
    )


@releases_scratch
def daily_frequent_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that enter or leave a stream's frequent set between consecutive days."""
    return frequent.daily_changes(
        _load_daily_items(spark, folder), TARGET.phi, _PORT_KEYS
    )


DAILY_FREQUENT_ITEM_CHANGES_SQL = f"""
    WITH counts AS (
        SELECT port, sent_at::DATE + lag AS day, item,
               count(*) FILTER (lag = 0) AS item_count, count(*) FILTER (lag = 1) AS previous_count
        FROM {sql.ITEMS}, (VALUES (0), (1)) lags(lag) WHERE sent_at IS NOT NULL GROUP BY ALL),
    totals AS (SELECT port, day, sum(item_count) AS n, sum(previous_count) AS previous_n FROM counts GROUP BY ALL)
    SELECT port, day, item, IF(item_count >= {_PHI} * n, 'entered', 'left') AS change, item_count, previous_count
    FROM counts JOIN totals USING (port, day)
    WHERE n > 0 AND previous_n > 0 AND (item_count >= {_PHI} * n) != (previous_count >= {_PHI} * previous_n)"""


@releases_scratch
def frequent_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent lines in the unparsed input, to reveal formatting variants and recurring malformed records."""
    lines = (
        load_table(spark, folder, "item_lines")
        .filter("line IS NOT NULL")
        .select("seq", "port", "line")
    )
    frequent_lines = frequent.frequent_items(
        materialize(lines.distinct()), 0.0005, _PORT_KEYS, item=["line"]
    )
    return frequent_lines.selectExpr("port", "line", "item_count AS line_count")


FREQUENT_RAW_LINES_SQL = f"""
    SELECT port, line, count(DISTINCT seq) AS line_count FROM item_lines WHERE line IS NOT NULL GROUP BY port, line
    QUALIFY line_count >= {sql.double(0.0005)} * sum(line_count) OVER (PARTITION BY port)"""


@releases_scratch
def reservoir_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a uniform sample of 1,000 records from each stream."""
    sample = sampling.reservoir_sample(
        load_items(spark, folder, "port"), SAMPLE_SIZE, _PORT_KEYS
    )
    return sample.select("port", "slot", "seq", "item")


@releases_scratch
def reservoir_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily frequent items from a small reservoir sample and flag each as a true or false positive."""
    items = _load_daily_items(spark, folder)
    sample = sampling.reservoir_sample(items, TARGET.reservoir_size, _PORT_DAY_KEYS)
    return _flag_true_frequent(
        sampling.reservoir_frequent_items(sample, _PORT_DAY_KEYS), items
    )


@releases_scratch
def sticky_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stream's sticky sampling counts. An item is counted from its first sampled occurrence."""
    items = load_items(spark, folder, "port")
    return sampling.sticky_counts(
        items, frequent.stream_lengths(items, _PORT_KEYS), FINE_TARGET, _PORT_KEYS
    )


@releases_scratch
def sticky_frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily frequent items with sticky sampling and flag each as a true or false positive."""
    items = _load_daily_items(spark, folder)
    lengths = frequent.stream_lengths(items, _PORT_DAY_KEYS)
    counts = sampling.sticky_counts(items, lengths, TARGET, _PORT_DAY_KEYS).drop(
        "admitted_seq"
    )
    return _flag_true_frequent(
        sampling.sticky_frequent_items(counts, lengths, TARGET, _PORT_DAY_KEYS), items
    )


@releases_scratch
def replayable_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare memory use and true positives of the three methods, seeded for reproducibility across engines."""
    items = load_items(spark, folder, "port")
    return comparison.method_summary(
        items, frequent.stream_lengths(items, _PORT_KEYS), TARGET, _PORT_KEYS, seed=42
    )


REPLAYABLE_METHOD_SUMMARY_SQL = f"""
    WITH drawn AS (
        SELECT *, ('0x' || md5('42:' || seq)[:13])::BIGINT / 2 ** 52 AS draw, count(*) OVER (PARTITION BY port) AS n
        FROM {sql.ITEMS}),
    marked AS (
        SELECT *, row_number() OVER (PARTITION BY port ORDER BY draw, seq) <= {TARGET.reservoir_size} AS is_sampled,
               bool_or(draw < {sql.double(TARGET.sticky_budget)} / n)
                   OVER (PARTITION BY port, item ORDER BY seq) AS is_tracked
        FROM drawn),
    counts AS (
        SELECT port, n, count(*) >= {_PHI} * n AS is_true, count(*) FILTER (is_sampled) AS sampled,
               count(*) FILTER (is_tracked) AS tracked
        FROM marked GROUP BY port, n, item),
    entries AS (
        SELECT port, is_true, 'exact' AS method, 1 AS held, is_true AS is_reported FROM counts
        UNION ALL SELECT port, is_true, 'reservoir', sampled, sampled > 0 FROM counts
        UNION ALL SELECT port, is_true, 'sticky', (tracked > 0)::INT,
                         tracked >= {sql.double(TARGET.sticky_share)} * n FROM counts)
    SELECT port, method, sum(held)::BIGINT AS structure_size, count(*) FILTER (is_reported) AS n_reported,
           count(*) FILTER (is_reported AND is_true) AS n_true
    FROM entries GROUP BY ALL"""


@releases_scratch
def sampler_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each sampler detects each true frequent item over 100 independent runs."""
    return comparison.sampler_hit_rates(
        load_items(spark, folder, "port"), TARGET, 100, _PORT_KEYS
    )


def _load_daily_items(spark: SparkSession, folder: str) -> DataFrame:
    return load_items(spark, folder, "port", "sent_at").selectExpr(
        "seq", "item", "port", "date(sent_at) AS day"
    )


def _flag_true_frequent(estimates: DataFrame, daily_items: DataFrame) -> DataFrame:
    ground_truth = frequent.frequent_items(daily_items, TARGET.phi, _PORT_DAY_KEYS)
    return frequent.mark_true_frequent(estimates, ground_truth, _PORT_DAY_KEYS)
