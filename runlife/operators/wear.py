"""Signs of wear within single engines, and how long a fleet's engines last."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.columns import feature_position, pearson, rank_key, ranked, to_long
from runlife.layout import CYCLE, FLEET, SENSORS, SPLIT, TRAIN, UNIT
from runlife.operators.correlation import corr_with_rul
from runlife.operators.engines import WHOLE, by_length, each_engine, series
from runlife.operators.ranks import millionths, with_mean_rank, with_running_counts
from runlife.operators.stages import LATE, early_late_means
from runlife.operators.timeline import BLOCK, with_previous


def trend_slopes(staged: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, unit_id, feature, n_readings, slope, r, rank``: each engine's trends over its late life.

    ``slope`` is the least-squares change per cycle, 0 for equal readings and null below two;
    ``r`` is the correlation with cycle, null for equal readings too. Slopes of different sensors have
    different units, so an engine's sensors are ranked by the size of r. Takes rows with a life stage.
    """
    long = to_long(staged.where(F.col("life_stage") == LATE), [FLEET, UNIT, CYCLE], features)
    x, y = F.when(F.col("value").isNotNull(), F.col(CYCLE).cast("double")), F.col("value")
    moments = long.groupBy(UNIT, "feature").agg(
        F.max_by(FLEET, CYCLE).alias(FLEET),
        F.count("value").cast("bigint").alias("n_readings"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    several = F.col("n_readings") > 1
    slope = F.when(several & F.col("varies"), F.try_divide("sxy", "sxx")).when(several, F.lit(0.0))
    r = F.when(several & F.col("varies"), pearson(F.col("sxy"), F.col("sxx"), F.col("syy")))
    trends = moments.select(FLEET, UNIT, "feature", "n_readings", slope.alias("slope"), r.alias("r"))
    return ranked(trends, [UNIT], [rank_key(F.abs("r")).desc_nulls_last(), feature_position(F.col("feature"))])


def change_points(readings: DataFrame, lifetimes: DataFrame, features: Sequence[str] = SENSORS, whole: int = WHOLE) -> DataFrame:
    """When each sensor of each engine leaves its first level, by Pettitt's test on ranks.

    For a cut after t readings, U(t) counts the pairs across it that rise less those that fall. The
    cut with the largest |U| is the change (the first of equal ones). Returns ``fleet, unit_id, feature,
    n_values, change_cycle, statistic, p_value, rul`` for sensors with two different values, rounded to
    6 decimals; ``fleet`` and ``rul`` come from ``lifetimes``. One glitch counts as one high or low value.

    No pairs are formed: a reading adds to U the number of larger readings less that of smaller ones,
    which follows from its rank. Engines of more than ``whole`` rows are spread over many tasks.
    """
    short, long = by_length(readings.select(UNIT, CYCLE, *features), whole)
    found = _whole_changes(short, features).unionByName(_sliced_changes(long, features))
    n, u = F.col("n_values").cast("double"), F.col("statistic").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * u**2 / (n**3 + n**2)))
    return found.join(lifetimes.select(FLEET, UNIT, "lifetime"), UNIT).select(
        FLEET, UNIT, "feature", "n_values", "change_cycle", "statistic", p_value.alias("p_value"),
        (F.col("lifetime") - F.col("change_cycle")).cast("bigint").alias("rul"),
    )


def _whole_changes(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    def found(engine: pa.Table) -> list[tuple]:
        cycles, unit, changes = engine[CYCLE].to_numpy(), engine[UNIT][0].as_py(), []
        for name, places, values in series(engine, features):
            _, rank, same = np.unique(values, return_inverse=True, return_counts=True)
            if len(same) < 2:
                continue
            weight = len(values) - same - 2 * (np.cumsum(same) - same)
            u = np.cumsum(weight[rank])[:-1]
            cut = int(np.abs(u).argmax())
            changes.append((unit, name, len(values), int(cycles[places[cut + 1]]), int(u[cut])))
        return changes

    rounded = readings.select(UNIT, CYCLE, *[millionths(c).alias(c) for c in features])
    return each_engine(rounded, found, f"{UNIT} bigint, feature string, n_values bigint, change_cycle bigint, statistic bigint")


def _sliced_changes(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Ranks and running sums are both taken in slices (of neighbouring values, then of neighbouring cycles),
    with a small table of slice totals in between."""
    group = [UNIT, "feature"]
    long = to_long(readings, [UNIT, CYCLE], features).where("value IS NOT NULL").select(*group, CYCLE, millionths("value").alias("v"))
    whole = Window.partitionBy(*group)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    counts = with_running_counts(long.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("same")), group, "v", ["same"])
    weight = F.col("same_total") - F.col("same") - 2 * F.col("same_below")
    weights = counts.where("same < same_total").select(*group, "v", weight.alias("weight"))

    blocked = long.join(weights, [*group, "v"]).withColumn("block", F.floor(F.col(CYCLE) / BLOCK))
    so_far = F.coalesce(F.sum("weight").over(before(Window.partitionBy(*group, "block").orderBy(CYCLE))), F.lit(0))
    # Within a block |U| is largest where the block's own sum is largest or smallest, whatever came before.
    blocks = blocked.withColumn("u", so_far).groupBy(*group, "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("weight").alias("sum"),
        F.max(F.struct("u", (-F.col(CYCLE)).alias("at"))).alias("high"),
        F.max(F.struct((-F.col("u")).alias("u"), (-F.col(CYCLE)).alias("at"))).alias("low"),
    )
    earlier = F.coalesce(F.sum("sum").over(before(whole.orderBy("block"))), F.lit(0))
    cuts = blocks.withColumn("earlier", earlier).select(
        *group, "n",
        F.explode(F.array(
            F.struct((F.col("earlier") + F.col("high.u")).alias("u"), F.col("high.at").alias("at")),
            F.struct((F.col("earlier") - F.col("low.u")).alias("u"), F.col("low.at").alias("at")),
        )).alias("cut"),
    )
    best = cuts.groupBy(*group).agg(
        (F.sum("n") / 2).cast("bigint").alias("n_values"),
        F.max(F.struct(F.abs("cut.u").alias("size"), F.col("cut.at").alias("at"), F.col("cut.u").alias("u"))).alias("best"),
    )
    return best.select(*group, "n_values", (-F.col("best.at")).alias("change_cycle"), F.col("best.u").cast("bigint").alias("statistic"))


def regime_degradation(staged: DataFrame) -> DataFrame:
    """How each sensor follows wear once regimes are taken out: ``fleet, feature, r_rul, early_mean, late_mean, shift, rank``.

    Takes the standardised train rows with their lifetime and life stage.
    """
    rows = staged.withColumn("rul", F.col("lifetime") - F.col(CYCLE))
    r = corr_with_rul(rows).select(FLEET, "feature", F.col("r").alias("r_rul"))
    summary = r.join(early_late_means(rows), [FLEET, "feature"], "left").withColumn("shift", F.col("late_mean") - F.col("early_mean"))
    return ranked(summary, [FLEET], [rank_key(F.abs("r_rul")).desc_nulls_last(), feature_position(F.col("feature"))])


def survival_curve(rows: DataFrame) -> DataFrame:
    """``fleet, cycle, n_at_risk, n_failed, survival``: share of engines that outlive each cycle at which one failed.

    Engines still running when their record ends count as at risk up to there (Kaplan-Meier). Each engine
    counts once, with the fleet and split of its last row. After one aggregate per engine, a fleet is a
    table of its different durations.
    """
    last = rows.groupBy(UNIT).agg(F.max(F.struct(CYCLE, FLEET, SPLIT)).alias("last")).select("last.*")
    durations = last.groupBy(FLEET, CYCLE).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(SPLIT) == TRAIN).alias("n_failed"))
    longer = Window.partitionBy(FLEET).orderBy(F.desc(CYCLE))
    failures = durations.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_failed > 0")
    survival = F.product(1 - F.col("n_failed") / F.col("n_at_risk")).over(Window.partitionBy(FLEET).orderBy(CYCLE))
    return failures.select(FLEET, CYCLE, F.col("n_at_risk").cast("bigint"), F.col("n_failed").cast("bigint"), survival.alias("survival"))


def start_and_lifetime(readings: DataFrame, lifetimes: DataFrame, features: Sequence[str] = SENSORS, n: int = 10) -> DataFrame:
    """``fleet, feature, n_engines, r, rank``: whether engines that start high or low in a sensor last longer.

    An engine's start is its mean reading up to cycle ``n``, rounded to 6 decimals; r is Spearman's rank
    correlation with lifetime over the fleet's engines, null below two or without any spread.
    """
    early = readings.where(F.col(CYCLE) <= n).groupBy(UNIT).agg(*[F.avg(c).alias(c) for c in features])
    # Every engine has a place here, so that a fleet without early readings still has its rows.
    engines = to_long(lifetimes.join(early, UNIT, "left"), [FLEET, "lifetime"], features)
    starts = engines.where("value IS NOT NULL").select(FLEET, "feature", "lifetime", millionths("value").alias("start"))
    group = [FLEET, "feature"]
    ranks = with_mean_rank(with_mean_rank(starts, group, "start", "x"), group, "lifetime", "y")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.when(varies, pearson(F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x")))
    found = ranks.groupBy(*group).agg(F.count(F.lit(1)).alias("n_engines"), r.alias("r"))
    every = engines.select(*group).distinct().join(found, group, "left").withColumn("n_engines", F.coalesce("n_engines", F.lit(0)).cast("bigint"))
    return ranked(every, [FLEET], [rank_key(F.abs("r")).desc_nulls_last(), feature_position(F.col("feature"))])


def train_test_shift(readings: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, feature, n_train, n_test, ks, rank``: how far test readings depart from those that a model learns from.

    ``ks`` is the largest difference between the shares of train and of test readings up to any value
    (Kolmogorov-Smirnov), null where a split has none. Readings are compared to 6 decimals.
    """
    group = [FLEET, "feature"]
    long = to_long(readings, [FLEET, SPLIT], features)
    counts = long.where("value IS NOT NULL").groupBy(*group, millionths("value").alias("v")).agg(
        F.count_if(F.col(SPLIT) == TRAIN).alias("train"), F.count_if(F.col(SPLIT) != TRAIN).alias("test")
    )
    share = lambda c: F.try_divide(F.col(f"{c}_below") + F.col(c), F.col(f"{c}_total"))
    found = with_running_counts(counts, group, "v", ["train", "test"]).groupBy(*group).agg(
        F.max("train_total").alias("n_train"), F.max("test_total").alias("n_test"), F.max(F.abs(share("train") - share("test"))).alias("ks")
    )
    every = long.select(*group).distinct().join(found, group, "left").na.fill(0, ["n_train", "n_test"])
    return ranked(every, [FLEET], [rank_key("ks").desc_nulls_last(), feature_position(F.col("feature"))])


def missing_cycles(rows: DataFrame) -> DataFrame:
    """``fleet, split, unit_id, first_missing, last_missing, n_missing``: the gaps in every engine's history.

    Cycles count from 1 to the engine's last one. Fleet and split are those of its last row.
    """
    previous = F.greatest(F.coalesce(f"{CYCLE}_before", F.lit(0)), F.lit(0))
    steps = with_previous(rows.select(UNIT, CYCLE), [CYCLE], suffix="_before").withColumn("first_missing", previous + 1)
    gaps = steps.where(F.col("first_missing") < F.col(CYCLE)).select(UNIT, "first_missing", (F.col(CYCLE) - 1).alias("last_missing"))
    last = rows.groupBy(UNIT).agg(F.max_by(FLEET, CYCLE).alias(FLEET), F.max_by(SPLIT, CYCLE).alias(SPLIT))
    return gaps.join(last, UNIT).select(
        FLEET, SPLIT, UNIT, "first_missing", "last_missing", (F.col("last_missing") - F.col("first_missing") + 1).alias("n_missing")
    )
