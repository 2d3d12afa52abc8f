"""Feed ingestion: request URLs, parsing of landed bodies with reject reasons, and rejects.

Parsing runs on Spark's VARIANT type, so each body is parsed once, JVM-side, and
paths are read from the binary variant rather than by re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.json import enclosed_json, enclosed_parts, strict_int_of, variant_path, variant_type
from gazette.functions.text import code_points, percent_encode
from gazette.operators.layout import spread
from gazette.session import use_json_semantics

# Reject reasons, in the order they are tested.
REASONS = ["fetch", "bad_json", "missing_field", "bad_integer", "too_long"]
UNKNOWN_ZONE = "unknown_zone"

# Paths into an array that starts with the body's value.
TEMP_PATH = "$[0].current_condition[0].temp_C"
DESC_PATH = "$[0].current_condition[0].lang_pt[0].value"
DESC_LIMIT = 100


def build_requests(zones: DataFrame, url_template: str) -> DataFrame:
    """One request per zone: id, city and url, with the city percent-encoded into ``{city}``.

    A NULL city gives a NULL url; that zone is rejected later with reason ``fetch``.
    """
    before, after = url_template.split("{city}", 1)
    url = F.concat(F.lit(before), percent_encode(F.col("city")), F.lit(after))
    return zones.select("id", "city", url.alias("url"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct seq: zone_id, forecast_date, description, temperature, reason.

    Rejected rows carry the first failing reason and NULL values; a JSON null
    description is accepted as NULL. The body is parsed once per row: each step is
    its own projection, and Spark keeps an expensive column that later steps use more
    than once instead of inlining it into every use. Repeated landings of a seq are
    exact copies, so the narrow parsed rows are deduplicated, never the raw bodies.
    """
    use_json_semantics(responses.sparkSession)
    keep = ["seq", "zone_id", "forecast_date"]
    parsed = (
        spread(responses)
        .select(*keep, "error", "body", *enclosed_parts(F.col("body")))
        .select(*keep, "error", "body", enclosed_json(F.col("__enclosed"), F.col("__alone")).alias("__v"))
        .select(*keep, "error", "body", "__v", variant_path(F.col("__v"), TEMP_PATH).alias("__t"), variant_path(F.col("__v"), DESC_PATH).alias("__d"))
        .select(
            *keep, "error", "body", "__v", "__t", "__d",
            variant_type(F.col("__t")).alias("__kind"),
            F.try_variant_get(F.col("__t"), "$", "string").alias("__text"),
            F.try_variant_get(F.col("__d"), "$", "string").alias("__desc"),
        )
        .select(*keep, "error", "body", "__v", "__t", "__d", "__desc", strict_int_of(F.col("__kind"), F.col("__t"), F.col("__text")).alias("__temp"))
    )
    reason = (
        F.when(F.col("error").isNotNull() | F.col("body").isNull(), F.lit("fetch"))
        .when(F.col("__v").isNull(), F.lit("bad_json"))
        .when(F.col("__t").isNull() | F.col("__d").isNull(), F.lit("missing_field"))
        .when(F.col("__temp").isNull(), F.lit("bad_integer"))
        .when(F.coalesce(code_points(F.col("__desc")) > DESC_LIMIT, F.lit(False)), F.lit("too_long"))
    )
    ok = F.col("reason").isNull()
    return (
        parsed.select(*keep, F.col("__desc").alias("description"), F.col("__temp").alias("temperature"), reason.alias("reason"))
        .select(*keep, F.when(ok, F.col("description")).alias("description"), F.when(ok, F.col("temperature")).alias("temperature"), "reason")
        .dropDuplicates(["seq"])
    )


def with_zone_check(parsed: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``city`` and turn accepted rows of unknown zones into ``unknown_zone`` rejects.

    Zones is a dimension: the optimizer broadcasts it when its size allows, and
    adaptive execution splits a hot zone's partition otherwise.
    """
    z = zones.select(F.col("id").alias("zone_id"), "city", F.lit(True).alias("__known"))
    joined = parsed.join(z, "zone_id", "left")
    reason = F.when(F.col("reason").isNull() & F.col("__known").isNull(), F.lit(UNKNOWN_ZONE)).otherwise(F.col("reason"))
    ok = reason.isNull()
    return joined.select(
        "seq",
        "zone_id",
        "forecast_date",
        F.when(ok, F.col("description")).alias("description"),
        F.when(ok, F.col("temperature")).alias("temperature"),
        reason.alias("reason"),
        "city",
    )


def reject_message() -> Column:
    """The log message of a rejected response, naming the city (empty when unknown) and the reason."""
    return F.concat(F.lit("Error fetching weather for "), F.coalesce(F.col("city"), F.lit("")), F.lit(": "), F.col("reason"))


def reject_log(checked: DataFrame) -> DataFrame:
    """One message per rejected response."""
    return checked.where(F.col("reason").isNotNull()).select(
        "seq", "zone_id", "forecast_date", "city", "reason", reject_message().alias("message")
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Accepted responses: seq, zone_id, forecast_date, description, temperature."""
    return checked.where(F.col("reason").isNull()).select("seq", "zone_id", "forecast_date", "description", "temperature")


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected responses per run date and reason."""
    return rejects.groupBy("forecast_date", "reason").agg(F.count(F.lit(1)).alias("rejected"))
