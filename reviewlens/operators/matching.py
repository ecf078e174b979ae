"""Propensity scores and optimal one-to-one matching on them.

Scores come from MLlib's logistic regression.  Matching pairs every subject of the smaller
arm with a distinct subject of the larger arm so that the total score gap is least.
Scores lie on a line, so an optimal matching can be taken order-preserving, and no graph
is needed:

1. Sort each stratum by score and walk it with +1 for a smaller-arm subject and -1 for a
   larger-arm one.  A larger-arm subject at which the running sum reaches a new low
   (below zero), both from the left and from the right, is never needed, and no optimal
   pair crosses it; removing those subjects cuts the stratum into independent blocks.
   The running sums are distributed (``running_sum``), not one task per stratum.
2. In a block with more subjects in the larger arm, the surplus ones are found and dropped.
   The block is walked by score in chunks of ``CHUNK`` rows, up and then down again.  What one
   chunk hands to the next is a table, so no task reads all rows of a large block.
3. Then each block has as many subjects in each arm and is matched in order: a rank join.

Walking up, let F(x) be the least cost so far with x smaller-arm subjects still unpaired (below
zero: larger-arm ones held for later).  F is convex, and every step between scores adds the step
to its slopes above x = 0 and takes it from those below, so a slope is kept as the score at which
it is zero.  A larger-arm subject is used when F does not rise at x, so the number of such slopes
above zero is all that the way down needs.
"""

from __future__ import annotations

import heapq
from functools import reduce

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import running_sum
from reviewlens.sources.stages import ensure_checkpoint_dir

CHUNK = 250_000
PAIR_SCHEMA = "treated_id bigint, control_id bigint, gap double"


def _ship_by_value() -> None:
    """Pickle this module's block solver by value, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propensity_scores(df: DataFrame, treat: str, features: list[str], id_col: str,
                      penalty: float = 1.0, max_iter: int = 500) -> DataFrame:
    """P(treated) from logistic regression minimising summed log loss + penalty/2 * |w|^2.

    MLlib minimises the mean loss, so the penalty is divided by the row count; the intercept
    is not penalised and features are used as given.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = df.count()
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(id_col, treat, *[F.col(f).cast("double") for f in features])
          .withColumn("_label", F.col(treat).cast("double")))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=penalty / n,
                               elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               maxIter=max_iter, tol=1e-12).fit(assembled)
    scored = model.transform(assembled)
    return scored.select(id_col, treat, vector_to_array("probability")[1].alias("score")).checkpoint(eager=True)


def _walk_up(rows: pd.DataFrame, slopes: pd.DataFrame) -> pd.DataFrame:
    """``reach`` of every row: for how many unpaired smaller-arm rows it is used; then the slopes left."""
    rows = rows.sort_values("at")
    below = [-z for z in slopes.loc[slopes["kind"] == "below", "zero"]]
    first = slopes.loc[slopes["kind"] == "above", "zero"].tolist()
    # The slopes above x = 0 twice: by the highest zero, and by the next one to turn positive.
    high, low = [(-z, i) for i, z in enumerate(first)], [(z, i) for i, z in enumerate(first)]
    for heap in (below, high, low):
        heapq.heapify(heap)
    moved, number, count, reach = set(), len(first), len(first), []
    for score, small in zip(rows["score"].tolist(), rows["small"].tolist()):
        while low and low[0][0] < score:
            i = heapq.heappop(low)[1]
            if i in moved:
                moved.discard(i)
            else:
                count -= 1
        reach.append(0 if small else count)
        if small:
            zero = 2 * score + heapq.heappop(below) if below else float("inf")
            count += 1
        elif count and -high[0][0] > score:
            top, i = heapq.heappop(high)
            moved.add(i)
            if top > float("-inf"):
                heapq.heappush(below, -(2 * score + top))
            zero = score
        else:
            heapq.heappush(below, -score)
            continue
        heapq.heappush(high, (-zero, number))
        heapq.heappush(low, (zero, number))
        number += 1
    out = rows[["id", "at", "small"]].assign(reach=reach, kind="row", zero=0.0)
    if rows["at"].iloc[-1] == rows["_nb"].iloc[-1]:
        return out
    left = [("below", -z) for z in below] + [("above", z) for z, i in low if i not in moved]
    return pd.concat([out, pd.DataFrame(left, columns=["kind", "zero"]).assign(id=0, at=0, small=0, reach=0)])


def _walk_down(rows: pd.DataFrame, unpaired: pd.DataFrame) -> pd.DataFrame:
    """The larger-arm rows that stay unused, and how many smaller-arm rows below are still unpaired."""
    rows = rows.sort_values("at", ascending=False)
    x, out = int(unpaired["value"].sum()), []
    for row, small, reach in zip(rows["id"].tolist(), rows["small"].tolist(), rows["reach"].tolist()):
        if small:
            x -= 1
        elif x < reach:
            x += 1
        else:
            out.append(("unused", row))
    return pd.DataFrame([*out, ("unpaired", x)], columns=["kind", "value"])


def _by_block(step, left: DataFrame, right: DataFrame, keys: list[str], schema: str) -> DataFrame:
    """``step`` on the rows that both tables have of each block, written down."""
    def run(values, a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return step(a, b).assign(**dict(zip(keys, values)))

    key_schema = ", ".join(f"{k} {left.schema[k].dataType.simpleString()}" for k in keys)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, f"{key_schema}, {schema}").checkpoint()


def _surplus(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """(keys, id) of the larger-arm rows that the best matching of each block leaves out."""
    _ship_by_value()
    rows = running_sum(rows.withColumn("_one", F.lit(1)), keys, order, "_one", "at")
    rows = rows.select(*keys, "id", "small", "score", "_nb", "at", F.floor((F.col("at") - 1) / CHUNK).alias("chunk")).checkpoint()
    last = rows.agg(F.max("chunk")).first()[0]
    walked, slopes = [], rows.select(*keys, F.lit("").alias("kind"), F.lit(0.0).alias("zero")).limit(0)
    for _ in range(0 if last is None else last + 1):
        done = _by_block(_walk_up, rows.filter(F.col("chunk") == len(walked)), slopes, keys,
                         "id bigint, at bigint, small int, reach bigint, kind string, zero double")
        walked.append(done.filter("kind = 'row'"))
        slopes = done.filter("kind != 'row'").select(*keys, "kind", "zero")
    unused = [rows.select(*keys, "id").limit(0)]
    unpaired = rows.select(*keys, F.lit(0).cast("bigint").alias("value")).limit(0)
    for part in reversed(walked):
        done = _by_block(_walk_down, part, unpaired, keys, "kind string, value bigint")
        unused.append(done.filter("kind = 'unused'").select(*keys, F.col("value").alias("id")))
        unpaired = done.filter("kind = 'unpaired'").select(*keys, "value")
    return reduce(DataFrame.unionByName, unused)


def match_on_score(df: DataFrame, id_col: str, treat: str, score: str,
                   strata: list[str] | None = None) -> DataFrame:
    """Optimal 1:1 pairs (treated_id, control_id, gap) within each stratum (and strata cols)."""
    ensure_checkpoint_dir(df.sparkSession)
    strata = list(strata or [])
    key = strata if strata else ["_all"]
    rows = df.select(*strata, F.col(id_col).alias("id"), F.col(treat).cast("int").alias("treat"),
                     F.col(score).cast("double").alias("score"))
    if not strata:
        rows = rows.withColumn("_all", F.lit(0))
    arms = rows.groupBy(*key).agg(F.sum("treat").alias("_nt"), F.count(F.lit(1)).alias("_n"))
    # The smaller arm is matched completely; ties in size go to the treated arm.
    arms = arms.withColumn("_small_arm", F.when(F.col("_nt") <= F.col("_n") - F.col("_nt"), 1).otherwise(0))
    rows = rows.join(F.broadcast(arms.select(*key, "_small_arm")), key)
    rows = rows.withColumn("small", (F.col("treat") == F.col("_small_arm")).cast("int")) \
               .withColumn("_step", F.when(F.col("small") == 1, 1).otherwise(-1))
    fwd = [F.asc("score"), F.asc("small"), F.asc("id")]
    bwd = [F.desc("score"), F.desc("small"), F.desc("id")]
    rows = running_sum(rows, key, fwd, "_step", "_pre", "_pre_min")
    rows = running_sum(rows, key, bwd, "_step", "_suf", "_suf_min")
    cut = (F.col("small") == 0) & (F.col("_pre") < F.col("_pre_min")) & (F.col("_suf") < F.col("_suf_min"))
    rows = rows.withColumn("_cut", cut.cast("int"))
    rows = running_sum(rows, key, fwd, "_cut", "_block")
    # Materialise the blocks once (reliable checkpoint in the shared folder): both steps below
    # read them, and the cut computation is not repeated on a retry.
    kept = rows.filter(F.col("_cut") == 0).select(*key, "_block", "id", "treat", "small", "score", "_small_arm") \
               .checkpoint(eager=True)
    sizes = kept.groupBy(*key, "_block").agg(F.sum("small").alias("_ns"), F.count(F.lit(1)).alias("_nb")).filter("_ns > 0")
    unbalanced = kept.join(sizes.filter("_ns * 2 != _nb"), [*key, "_block"])
    kept = kept.join(_surplus(unbalanced, [*key, "_block"], fwd), [*key, "_block", "id"], "left_anti")
    # The i-th smaller-arm row of a block pairs with its i-th larger-arm row.
    numbered = running_sum(kept.withColumn("_one", F.lit(1)), [*key, "_block", "small"], fwd, "_one", "_i")
    small_side = numbered.filter("small = 1").select(*key, "_block", "_i", F.col("id").alias("small_id"),
                                                     F.col("score").alias("_ss"), "_small_arm")
    large_side = numbered.filter("small = 0").select(*key, "_block", "_i", F.col("id").alias("large_id"),
                                                     F.col("score").alias("_ls"))
    pairs = small_side.join(large_side, [*key, "_block", "_i"]).select(
        *key, "small_id", "large_id", F.abs(F.col("_ss") - F.col("_ls")).alias("gap"), "_small_arm").checkpoint(eager=True)
    treated = F.when(F.col("_small_arm") == 1, F.col("small_id")).otherwise(F.col("large_id"))
    control = F.when(F.col("_small_arm") == 1, F.col("large_id")).otherwise(F.col("small_id"))
    return pairs.select(*strata, treated.alias("treated_id"), control.alias("control_id"), "gap")
