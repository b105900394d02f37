"""Topic records of ``coin-quotes``: schema, decoding and refusal reasons.

A record carries the coin id as its UTF-8 key and ``{"usd": <number>}`` as its
UTF-8 JSON value. A record is *valid* when the key is present and the value is
one JSON object whose field ``usd`` (exact case; single-quoted names and white
space allowed, other fields ignored) holds a JSON number other than NaN. Its
tick is ``(record timestamp, key as text, that number)``. Zero, negative and
infinite prices are kept.

The value is parsed with ``from_json`` into a double field, inside a wrapper
whose end must be reached, so text after the object makes a record invalid. That parse
already refuses booleans, objects, arrays and quoted numbers, and yields NaN
for ``NaN``; the one string it coerces is a quoted infinity such as
``"Infinity"``. So only infinite results are parsed a second time into a
VARIANT, whose type tells a JSON number from a quoted string. Most values hold
nothing but the number; a pattern reads those, and only the rest is parsed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.operators.ticks import COIN, PICK, PRICE, TS, live_pick

# Columns of a record as a message-stream source delivers it.
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

TOPIC = "coin-quotes"
POSITION = ["topic", "partition", "offset"]

# Refusal reasons, checked in this order.
NULL_KEY = "null_key"
NULL_VALUE = "null_value"
BAD_PAYLOAD = "bad_payload"

# A value with the one field usd and a finite number. A lone -0 is left to the parser, which reads the whole number 0.
_PLAIN = r'^\{"usd": ?(?!-0\})(-?(?:0|[1-9][0-9]{0,99})(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?)\}\z'

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def payload_field(value: Column, currency: str = "usd") -> Column:
    """Field ``currency`` of a UTF-8 JSON value as a VARIANT (null when absent or unparseable)."""
    return F.from_json(value.cast("string"), f"`{currency}` variant").getField(currency)


def payload_number(value: Column, currency: str = "usd") -> Column:
    """Field ``currency`` of a UTF-8 JSON value parsed as a double (null when not a number or quoted)."""
    return only_value(value.cast("string"), f"struct<`{currency}`: double>").getField(currency)


def only_value(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind``; null unless it is one JSON value with nothing but white space around it.

    The text is parsed inside an array whose end must be reached, so that further
    text spoils it. Only a text with a closing bracket could end the array itself.
    Such a text must also be a field of an object, where that bracket is an error,
    and the end carries the text's hash, which the text can't contain.
    """
    plain = F.concat(F.lit('{"all": ['), text, F.lit('], "end": 1}'))
    mark = F.xxhash64(text).cast("string")
    in_array = F.concat(F.lit('{"all": ['), text, F.lit('], "end": '), mark, F.lit("}"))
    in_object = F.concat(F.lit('{"one": '), text, F.lit(', "end": '), mark, F.lit("}"))
    bracket = F.contains(text, F.lit("]"))
    held = computed_once(
        F.from_json(F.when(bracket, in_array).otherwise(plain), f"`all` array<{kind}>, `end` long"),
        lambda w: F.when((w["end"] == F.when(bracket, F.xxhash64(text)).otherwise(1)) & (F.size(w["all"]) == 1), F.get(w["all"], F.lit(0))),
    )
    alone = F.from_json(in_object, "`end` long")["end"] == F.xxhash64(text)
    return F.when(~bracket | alone, held)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` where ``use`` may refer to its argument often without repeating the work."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_settled(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that later filters and projections read and never recompute.

    Spark moves filters below a projection and takes copies of its expressions
    along, but not below a generator, so costly columns come from one.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def checked_price(number: Column, value: Column, currency: str = "usd") -> Column:
    """``number`` when it is a JSON number other than NaN; infinite values are type-checked on ``value``."""
    infinite = F.abs(number) == F.lit(float("inf"))
    return (
        F.when(number.isNull() | F.isnan(number), F.lit(None).cast("double"))
        .when(infinite, computed_once(payload_field(value, currency), variant_price))
        .otherwise(number)
    )


def variant_price(field: Column) -> Column:
    """The double held by a VARIANT field, null unless it is a JSON number other than NaN."""
    number = F.try_variant_get(field, "$", "double")
    is_number = F.schema_of_variant(field).rlike(_NUMERIC_VARIANT)
    return F.when(is_number & ~F.isnan(number), number)


def classify(records: DataFrame) -> DataFrame:
    """Decode every record: position, tick columns, and ``reason`` (null when valid).

    Returns ``topic, partition, offset, timestamp, coin_name, price_usd,
    reason, raw_value``.
    """
    plain = F.regexp_extract(F.col("value").cast("string"), _PLAIN, 1).try_cast("double")
    read = with_settled(records.select("topic", "partition", "offset", TS, "key", "value"), _plain=plain)
    other = computed_once(payload_number(F.col("value")), lambda number: checked_price(number, F.col("value")))
    priced = with_settled(read, _price=F.coalesce("_plain", other))
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit(NULL_VALUE))
        .when(F.col("_price").isNull(), F.lit(BAD_PAYLOAD))
    )
    return priced.withColumn("reason", reason).select(
        "topic",
        "partition",
        "offset",
        TS,
        F.col("key").cast("string").alias(COIN),
        F.when(F.col("reason").isNull(), F.col("_price")).alias(PRICE),
        "reason",
        F.col("value").cast("string").alias("raw_value"),
    )


def decode(records: DataFrame) -> DataFrame:
    """One tick per valid record, repeats included, with its record position."""
    return classify(records).where(F.col("reason").isNull()).select("topic", "partition", "offset", TS, COIN, PRICE)


def rejected(records: DataFrame) -> DataFrame:
    """One row per invalid record with the reason it was refused and its raw value."""
    return classify(records).where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw_value")


def live_rows(records: DataFrame) -> DataFrame:
    """Valid topic ticks as ``timestamp, coin_name, pick`` rows (below stored rows on a tie)."""
    return decode(records).select(TS, COIN, live_pick().alias(PICK))


def encode(ticks: DataFrame, currency: str = "usd", keep: tuple[str, ...] = ()) -> DataFrame:
    """Ticks as topic records: key = coin id in UTF-8, value = ``{"<currency>": price}`` in UTF-8.

    The number is written with Spark's shortest round-trip double text (and
    ``Infinity``/``-Infinity`` for infinite prices), so it reads back to the
    same double. Columns named in ``keep`` are carried in front.
    """
    number = (
        F.when(F.col(PRICE) == F.lit(float("inf")), F.lit("Infinity"))
        .when(F.col(PRICE) == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.col(PRICE).cast("string"))
    )
    value = F.concat(F.lit('{"' + currency + '": '), number, F.lit("}"))
    return ticks.select(
        *keep,
        F.encode(F.col(COIN), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.col(TS).alias("timestamp"),
    )


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC, starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Publish ``key, value`` records to a Kafka topic, keyed by coin."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
