"""Mix sources by temperature, with DataFrame functions only.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural mix and 0
makes all sources equal. The exponent is bisected until the mix reaches a target entropy or the
smallest source its limit of repetitions. Each source's documents are then hashed into small blocks,
every epoch runs through the blocks in a permutation of its own, and reading stops at the source's
part of the token budget. No task ever holds more than a few blocks of a source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.functions.text import quoted
from tillhouse.llm.frames import (
    hash_key,
    repartition_if_small,
    text_or_empty,
    with_lookup,
)
from tillhouse.operators.execution import materialize
from tillhouse.operators.joins import unique_column_name, get_salt_bucket_count

# One job tries all the midpoints of six bisections, and five jobs settle nine digits.
_MIDPOINTS = 2**6
_BISECTION_JOBS = 5

# Rows of one id and text may share a block until they would fill this many by themselves.
_BLOCKS_PER_HOT_KEY = 16
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class MixTarget:
    """The mix to aim for.

    Attributes:
        entropy: how even the weights should be, as a share of the entropy of equal weights.
        max_epochs: how often any source may be read. It wins over ``entropy``.
        budget: the tokens to draw in all; by default as many as the corpus has.
        block_documents: the average size of a block.
        seed: picks the permutations.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: int | None = None
    block_documents: int = 64
    seed: int = 0


def word_count(text: Column) -> Column:
    """The number of runs of characters between white space, as a stand-in for tokens."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """One row for each time that a document is drawn, with all of its columns and these:

    - ``n_tokens``: its ``tokens``, by default its words; null and negative counts are 0.
    - ``weight``: its source's share of the budget.
    - ``epoch``: how often it was drawn before.
    - ``position``: the share of its source's quota that comes before it. Reading in this order
      interleaves the sources at their weights throughout.

    A document is drawn while its source's quota isn't used up, so a source overshoots by less than
    one document. Null is a source like any other. Documents and sources without tokens are never
    drawn. Repeated rows are separate documents: a few share a block, and many are spread over all.
    """
    size = word_count(text_or_empty()) if tokens is None else tokens
    own = unique_column_name("mix", docs)
    described = struct(
        hash_key(col("source"), col("source").isNull()).alias("source"),
        xxhash64(lit(target.seed), "doc_id", text_or_empty()).alias("draw"),
        greatest(size.cast("long"), lit(0)).alias("tokens"),
    )
    rows = repartition_if_small(docs).withColumn(own, described)
    narrow = materialize(rows.select(f"{own}.*"))
    is_crowd = col("count") > _BLOCKS_PER_HOT_KEY * target.block_documents
    crowds = narrow.groupBy("draw").count().filter(is_crowd)
    if not crowds.isEmpty():
        rows = _salt_hot_keys(rows, own, crowds)
        narrow = materialize(rows.select(f"{own}.*"))
    blocks = ceil(F.count("*") / target.block_documents).alias("blocks")
    sources = materialize(
        narrow.groupBy("source").agg(F.sum("tokens").alias("tokens"), blocks)
    )
    quotas = compute_source_quotas(sources, target)
    plans = quotas.select("source", struct(*quotas.columns))

    plan = unique_column_name("plan", docs)
    visits = unique_column_name("visits", docs)
    planned = with_lookup(narrow, col("source"), plans, "plan").filter(
        "plan IS NOT NULL"
    )
    rows = with_lookup(rows, col(own).source, plans, plan).filter(col(plan).isNotNull())
    block = _block_key(col(plan), col(own).draw)
    n_tokens = col(own).tokens
    rows = with_lookup(
        rows, block, _plan_block_epochs(planned, target.seed), visits, is_even=True
    )

    # A block is shuffled once, however many epochs read it.
    in_block = _exclusive_running_sum(n_tokens, [block], [col(own).draw, n_tokens])
    offset = col(visits).offset + col(own).before
    added = {
        "n_tokens": n_tokens,
        "weight": col(plan).weight,
        "epoch": col(visits).epoch,
        "position": offset / col(plan).quota,
    }
    return (
        rows.filter(col(visits).isNotNull())
        .withColumn(own, col(own).withField("before", in_block))
        .withColumn(visits, explode(visits))
        .filter((offset < col(plan).quota) & (n_tokens > 0))
        .withColumns(added)
        .drop(own, plan, visits)
    )


def compute_source_quotas(sources: DataFrame, target: MixTarget) -> DataFrame:
    """The sources that have ``tokens``, with the ``exponent``, a ``weight`` and a ``quota``."""
    sources = sources.filter(col("tokens") > 0)
    count, total = sources.agg(F.count("*"), coalesce(F.sum("tokens"), lit(1))).first()
    budget = total if target.budget is None else target.budget
    if count and budget > target.max_epochs * total:
        raise ValueError(
            f"{budget} tokens take more than {target.max_epochs} epochs of the corpus"
        )
    share = col("tokens") / total
    exponent = _bisect_exponent(
        sources.select(share.alias("share")), count, budget / total, target
    )
    mass = sources.agg(F.sum(share**exponent)).first()[0] or 1.0
    # Twelve digits hide the order in which the tasks' sums were added.
    weight = share**exponent / float(f"{mass:.12g}")
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    shares: DataFrame, count: int, mean_epochs: float, target: MixTarget
) -> float:
    """The smallest exponent in [0, 1] that exceeds neither the entropy nor the epochs, or else 1.

    Both fall as the exponent rises.
    """
    if count < 2:
        return 1.0
    low, high = 0.0, 1.0
    share = col("share")
    exponent = col("exponent")
    mass = F.sum(share**exponent)
    nats = log(mass) - F.sum(share**exponent * exponent * log(share)) / mass
    entropy = nats / math.log(count)
    epochs = F.max(share ** (exponent - 1)) / mass * mean_epochs
    is_allowed = (entropy <= target.entropy + 1e-12) & (epochs <= target.max_epochs)
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / _MIDPOINTS
        allowed = (
            shares.withColumn("point", explode(sequence(lit(0), lit(_MIDPOINTS))))
            .withColumn("exponent", low + col("point") * step)
            .groupBy("point")
            .agg(is_allowed.alias("is_allowed"))
            .filter("is_allowed")
        )
        first = min((row.point for row in allowed.collect()), default=None)
        if first is None or first == 0:
            return high if first is None else low
        low, high = low + (first - 1) * step, low + first * step
    return high


def _salt_hot_keys(rows: DataFrame, own: str, crowds: DataFrame) -> DataFrame:
    """Give each row of a crowd a draw of its own, from all of its values and its copy number.

    Equal rows are counted before the shuffle and dealt out in runs after it, so they never meet.
    """
    crowd, copies, first, copy = (
        unique_column_name(name, rows) for name in ("crowd", "copies", "first", "copy")
    )
    columns = [quoted(name) for name in rows.columns]
    marked = with_lookup(rows, col(own).draw, crowds, crowd)
    content = xxhash64(to_json(struct(*columns), {"timeZone": "UTC"}))
    run = sequence(first, least(col(first) + (_COPIES_PER_CHUNK - 1), copies))
    dealt = (
        marked.filter(col(crowd).isNotNull())
        .groupBy(*columns)
        .agg(F.count("*").alias(copies))
        .withColumn(first, explode(sequence(lit(1), copies, lit(_COPIES_PER_CHUNK))))
        .repartition(get_salt_bucket_count(rows.sparkSession), content, first)
        .withColumn(copy, explode(run))
        .withColumn(own, col(own).withField("draw", xxhash64(content, copy)))
    )
    return (
        marked.filter(col(crowd).isNull())
        .select(*columns)
        .union(dealt.select(*columns))
    )


def _block_key(plan: Column, draw: Column) -> Column:
    return concat_ws("/", plan.source, pmod(draw, plan.blocks).cast("string"))


def _plan_block_epochs(planned: DataFrame, seed: int) -> DataFrame:
    """For each block, the epochs that reach it and how many of its source's tokens come before.

    An epoch's permutation is cut into bands, about as many as each has blocks. Running sums within
    the bands and across them take the place of one sum over a whole source.
    """
    plan, tokens = col("plan"), col("tokens")
    epochs = sequence(lit(0), expr("int((plan.quota - 1) DIV plan.tokens)"))
    turn = shiftrightunsigned(xxhash64(lit(seed), "block", "epoch"), 1)
    visits = materialize(
        planned.filter(plan.quota > 0)
        .groupBy("plan", _block_key(plan, col("draw")).alias("block"))
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumns({"turn": turn, "band": floor(turn / 2.0**63 * sqrt(plan.blocks))})
    )
    band = ["plan", "epoch", "band"]
    band_offsets = (
        visits.groupBy(*band)
        .agg(F.sum(tokens).alias("tokens"))
        .select(
            *band,
            _exclusive_running_sum(tokens, band[:2], ["band"]).alias("band_offset"),
        )
    )
    in_band = _exclusive_running_sum(tokens, band, ["turn", "block"])
    return (
        visits.join(band_offsets, band)
        .withColumn("offset", col("epoch") * plan.tokens + col("band_offset") + in_band)
        .filter(col("offset") < plan.quota)
        .groupBy("block")
        .agg(collect_list(struct("epoch", "offset")))
    )


def _exclusive_running_sum(amount: Column, group: list, order: list) -> Column:
    so_far = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(so_far) - amount
