"""The routes that visitors take through the shop's pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators.sequence import following_in_sequence, next_in_sequence
from clickflow.operators.topk import top_k_per_group
from clickflow.sources.tables import read_table

LENGTHS = (3, 4, 5)
ACTIONS_PER_TASK = 100_000   # a task remembers every path of its sessions, some 500 bytes each


def page_stops(actions: DataFrame) -> DataFrame:
    """(session_id, action_time, page_id) of the last action of each stop.

    A session's actions are ordered by time and page; neighbouring ones on a page are one stop.
    Rows without a session, page or time are left out.
    """
    keys = ["session_id", "action_time", "page_id"]
    seen = actions.select(*keys).dropna().distinct()
    minute = F.substring("action_time", 1, 16)
    paired = next_in_sequence(seen, "session_id", ["action_time", "page_id"], "page_id", minute, "next_page")
    return paired.where("next_page IS NULL OR next_page <> page_id").select(*keys)


def frequent_paths(actions: DataFrame, lengths: Sequence[int] = LENGTHS, k: int = 20) -> DataFrame:
    """The ``k`` paths of each length that most sessions contain.

    A path is a run of neighbouring stops and may return to a page.  ``share`` compares its
    sessions with all that have a path of that length.  Equal numbers of sessions are ordered by
    the pages as numbers.  A session's repeats of a path merge before they are counted; for that
    the runs are dealt out in parts of limited size, whatever the number of actions.
    """
    runs = following_in_sequence(page_stops(actions), "session_id", ["action_time", "page_id"], "page_id",
                                 F.substring("action_time", 1, 16), max(lengths) - 1, "run")
    # A path without pages stands for all paths of its length, so one count gives the totals too.
    each = F.array(*(F.struct(F.lit(n).alias("steps"), pages.alias("pages")) for n in lengths
                     for pages in (F.slice("run", 1, n), F.lit(None).cast("array<bigint>"))))
    # Repeats of a path begin with the same page, so they meet even if a busy session is split.
    parts = runs.select("session_id", "run").repartition(
        1 + actions.count() // ACTIONS_PER_TASK, "session_id", F.get("run", F.lit(0)))
    found = (parts.select("session_id", F.size("run").alias("longest"), F.inline(each)).where("steps <= longest")
             .groupBy("steps", "pages").agg(F.count_distinct("session_id").alias("sessions")))
    first = [F.col("pages").isNotNull().asc(), F.col("sessions").desc(), F.col("pages").asc()]
    top = top_k_per_group(found, ["steps"], first, k + 1)
    total = F.max(F.when(F.col("pages").isNull(), F.col("sessions"))).over(Window.partitionBy("steps"))
    return (top.withColumn("share", F.col("sessions") / total).where("pages IS NOT NULL")
            .select("steps", (F.col("position") - 1).cast("int").alias("position"), "pages", "sessions", "share"))


def run_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_paths(read_table(spark, data_dir, "user_actions"))


FREQUENT_PATHS_SQL = """
WITH a AS (SELECT DISTINCT session_id, action_time, page_id FROM user_actions
           WHERE session_id IS NOT NULL AND action_time IS NOT NULL AND page_id IS NOT NULL),
s AS (SELECT *, lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS previous FROM a),
r AS (SELECT session_id, list(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id
                                             ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
      FROM s WHERE previous IS DISTINCT FROM page_id),
p AS (SELECT DISTINCT session_id, CAST(n AS INTEGER) AS steps, run[1:n] AS pages FROM r, range(3, 6) t(n)
      WHERE len(run) >= n),
t AS (SELECT steps, count(DISTINCT session_id) AS total FROM p GROUP BY 1),
c AS (SELECT steps, pages, count(*) AS sessions FROM p GROUP BY ALL)
SELECT steps, CAST(row_number() OVER (PARTITION BY steps ORDER BY sessions DESC, pages) AS INTEGER) AS position,
       pages, sessions, sessions / total AS share
FROM c JOIN t USING (steps) QUALIFY position <= 20"""
