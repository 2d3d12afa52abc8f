"""Check page captures against dated URL lists, as the lists stood when the page was fetched.

List entries say from which day a domain is on a list or off it. They become validity
intervals; a capture matches a list if its host, or a domain above it, lies in an interval
that holds its fetch day. Everything is joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Scheme, user and host. What follows the host may hold anything, as it does on the web.
_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:\s]*)"


def host(url: Column) -> Column:
    """Lower-case host of an absolute URL; null if there is none.

    The rest of the URL need not be valid: captured links hold spaces, bars and stray percent
    signs, and hosts with underscores or letters beyond ASCII.
    """
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), F.lit(".")), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Days on which domains are listed: list, domain, since, until (exclusive, null: still).

    ``entries`` has list, domain, day and listed (false takes the domain off). Of several
    entries for one day, being listed wins. Entries without a domain, day or state are
    ignored. Days are reduced first, so one busy domain has at most a row a day to order.
    """
    named = entries.select("list", F.lower("domain").alias("domain"), F.col("day").cast("date").alias("day"), "listed")
    days = named.dropna(subset=["list", "domain", "day", "listed"]).groupBy("list", "domain", "day").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "domain").orderBy("day")
    changes = days.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed <> was")
    ends = changes.withColumn("until", F.lead("day").over(order))
    return ends.where("listed").select("list", "domain", F.col("day").alias("since"), "until")


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the lists it was on: page_id, url, host, fetched_on, lists, blocked.

    ``captures`` has page_id, url and fetched_on. Lists are judged once for each host and day,
    so a host with very many pages costs no more there, and only the short verdicts are
    joined back. Captures without a host or day are on no list. Repeated rows stay repeated.
    """
    pages = captures.select("page_id", "url", host(F.col("url")).alias("host"), F.col("fetched_on").cast("date").alias("fetched_on"))
    labels = F.split("host", r"\.")
    # The host itself and every domain above it.
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    seen = pages.select("host", "fetched_on").dropna().distinct().withColumn("domain", F.explode(above))
    active = seen.join(list_intervals(entries), "domain").where("since <= fetched_on AND (until IS NULL OR fetched_on < until)")
    verdicts = active.groupBy("host", "fetched_on").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    judged = pages.join(verdicts, ["host", "fetched_on"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return judged.select("page_id", "url", "host", "fetched_on", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
