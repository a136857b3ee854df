"""Raw action lines to the typed action table, with invalid lines set aside.

A line is stripped of surrounding white space and trailing underscores and split on
'_'.  It is valid with exactly 13 fields, a ``yyyy-MM-dd`` date, a
``yyyy-MM-dd HH:mm:ss`` time, integer user, page, click and city fields, and list
fields that are 'null' or comma lists of integers.  Sentinels become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.plans import duck as D
from clickflow.session import work_dir
from clickflow.sources.tables import TYPED_ACTIONS, read_table

INTEGER = r"^-?[0-9]+\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _int_ok(c: Column) -> Column:
    return c.rlike(INTEGER) & c.try_cast("bigint").isNotNull()


# A list field: 'null', or comma-separated integers with optional spaces and empty elements.
LIST = r"^(null|( *-?[0-9]+ *)?(,( *-?[0-9]+ *)?)*)\z"


def _list_ok(c: Column) -> Column:
    """A list field is 'null' or a comma list of integers (elements trimmed, empty skipped).

    The pattern decides alone unless an element has 19 or more digits; only then are the
    elements cast to check that they fit 64 bits.
    """
    elems = F.filter(F.transform(F.split(c, ","), lambda e: F.trim(e)), lambda e: e != F.lit(""))
    fits = F.forall(elems, lambda e: e.try_cast("bigint").isNotNull())
    return c.rlike(LIST) & F.when(c.rlike("[0-9]{19}"), fits).otherwise(F.lit(True))


def _tag_action_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``valid`` and, for valid lines, its 13 typed fields; invalid lines keep ``raw``."""
    stripped = F.regexp_replace(F.regexp_replace("value", r"^[ \t\r]+", ""), r"[ \t\r_]+\z", "")
    p = F.split(stripped, "_", -1)
    f = [F.get(p, i) for i in range(13)]
    date = F.try_to_date(f[0], "yyyy-MM-dd")
    time = F.try_to_timestamp(f[4], F.lit("yyyy-MM-dd HH:mm:ss"))
    valid = (F.col("value").isNotNull()
             & (F.size(p) == 13)
             & f[0].rlike(DATE) & date.isNotNull()
             & f[4].rlike(TIME) & time.isNotNull()
             & _int_ok(f[1]) & _int_ok(f[3]) & _int_ok(f[6]) & _int_ok(f[7]) & _int_ok(f[12])
             & _list_ok(f[8]) & _list_ok(f[9]) & _list_ok(f[10]) & _list_ok(f[11]))
    tagged = lines.select("value", F.coalesce(valid, F.lit(False)).alias("valid"), p.alias("__p"))

    def typed(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    def click(i: int) -> Column:
        v = F.get("__p", i).cast("bigint")
        return typed(F.when(v != F.lit(A.NO_CLICK), v))

    def ids(i: int) -> Column:
        return typed(A.id_list_or_null(F.get("__p", i)))

    kw = F.get("__p", 5)
    return tagged.select(
        typed(F.to_date(F.get("__p", 0), "yyyy-MM-dd")).alias("date"),
        typed(F.get("__p", 1).cast("bigint")).alias("user_id"),
        typed(F.get("__p", 2)).alias("session_id"),
        typed(F.get("__p", 3).cast("bigint")).alias("page_id"),
        typed(F.to_timestamp(F.get("__p", 4), "yyyy-MM-dd HH:mm:ss")).alias("action_time"),
        typed(F.when(kw != F.lit(A.NO_LIST), kw)).alias("search_keyword"),
        click(6).alias("click_category_id"), click(7).alias("click_product_id"),
        ids(8).alias("order_category_ids"), ids(9).alias("order_product_ids"),
        ids(10).alias("pay_category_ids"), ids(11).alias("pay_product_ids"),
        typed(F.get("__p", 12).cast("bigint")).alias("city_id"),
        F.when(~F.col("valid"), F.col("value")).alias("raw"),
        "valid")


TYPED_COLUMNS = [f.name for f in TYPED_ACTIONS.fields]


def split_action_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed actions, invalid lines with their original text in ``value``)."""
    tagged = _tag_action_lines(lines)
    return (tagged.where("valid").select(*TYPED_COLUMNS),
            tagged.where(~F.col("valid")).select(F.col("raw").alias("value")))


def ingest_action_lines(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse and write the lines in one pass; return (typed table, quarantine) read back.

    One write, partitioned by ``valid``: ``valid=true`` holds the typed table and
    ``valid=false`` the quarantined lines' text, so the input is read and parsed once.
    """
    _tag_action_lines(lines).write.partitionBy("valid").parquet(out)
    back = lines.sparkSession.read.parquet(out)
    # Partition values come back as text; the filter prunes to one folder.
    ok = F.col("valid").cast("string") == F.lit("true")
    typed = back.where(ok).select(*[F.col(f.name).cast(f.dataType) for f in TYPED_ACTIONS.fields])
    bad = back.where(~ok).select(F.col("raw").alias("value"))
    return typed, bad


def run_ingest_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    typed, _ = ingest_action_lines(read_table(spark, data_dir, "action_log"), work_dir(spark, "actions"))
    return typed


def _duck_int(x: str) -> str:
    return f"(regexp_matches({x}, '^-?[0-9]+$') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


def _duck_list(x: str) -> str:
    return (f"({x} = 'null' OR coalesce(list_bool_and(list_transform(list_filter(list_transform("
            f"string_split({x}, ','), lambda e: trim(e)), lambda e: e <> ''), "
            f"lambda e: regexp_matches(e, '^-?[0-9]+$') AND TRY_CAST(e AS BIGINT) IS NOT NULL)), true))")


def _duck_ids(x: str) -> str:
    return f"CASE WHEN {x} = 'null' THEN NULL ELSE {D.ids(x)} END"


INGEST_ACTION_LINES_SQL = f"""
WITH s AS (SELECT regexp_replace(regexp_replace(value, '^[ \\t\\r]+', ''), '[ \\t\\r_]+$', '') AS v FROM action_log
           WHERE value IS NOT NULL),
f AS (SELECT string_split(v, '_') AS p FROM s),
ok AS (
  SELECT p FROM f
  WHERE len(p) = 13
    AND regexp_matches(p[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(p[1], '%Y-%m-%d') IS NOT NULL
    AND regexp_matches(p[5], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
    AND try_strptime(p[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND {_duck_int('p[2]')} AND {_duck_int('p[4]')} AND {_duck_int('p[7]')} AND {_duck_int('p[8]')}
    AND {_duck_int('p[13]')}
    AND {_duck_list('p[9]')} AND {_duck_list('p[10]')} AND {_duck_list('p[11]')} AND {_duck_list('p[12]')})
SELECT CAST(p[1] AS DATE) AS date, CAST(p[2] AS BIGINT) AS user_id, p[3] AS session_id,
       CAST(p[4] AS BIGINT) AS page_id, timezone('UTC', strptime(p[5], '%Y-%m-%d %H:%M:%S')) AS action_time,
       CASE WHEN p[6] <> 'null' THEN p[6] END AS search_keyword,
       CASE WHEN CAST(p[7] AS BIGINT) <> -1 THEN CAST(p[7] AS BIGINT) END AS click_category_id,
       CASE WHEN CAST(p[8] AS BIGINT) <> -1 THEN CAST(p[8] AS BIGINT) END AS click_product_id,
       {_duck_ids('p[9]')} AS order_category_ids, {_duck_ids('p[10]')} AS order_product_ids,
       {_duck_ids('p[11]')} AS pay_category_ids, {_duck_ids('p[12]')} AS pay_product_ids,
       CAST(p[13] AS BIGINT) AS city_id
FROM ok"""
