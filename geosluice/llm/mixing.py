"""Temperature-based source mixing, implemented entirely in Spark SQL.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1
(proportional), then normalised. Its quota is its weight times the token budget. A source's n
documents are hashed into about sqrt(n) blocks, and each epoch reads the blocks in a new
permutation until the next document would exceed the quota. A window partition therefore holds
at most one row per block or the rows of one block, regardless of source size, and the full
documents are only joined to a table with one row per source.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame

from geosluice.functions.sql import identifier, literal
from geosluice.operators.relational import skew_aware_join, summarize
from geosluice.storage import StagingArea

WORD_COUNT = r"regexp_count(text, '\\S+')"

# Each Spark job evaluates all candidate midpoints for the next eight bisection steps.
_MIDPOINTS, _JOBS = 2**8, 3
# Structs compare equal even when their field is null, which makes the source join key null-safe.
_SOURCE_KEY_EXPR = "struct(string(source) AS source) AS origin"
_ADDED_COLUMNS = ("epoch", "position", "source_weight")


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of the entropy of uniform weights.
    ``max_epochs`` caps the number of passes over any source and takes precedence over ``entropy``.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    entropy: float = 0.97
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "entropy must lie in [0, 1], and budget in (0, max_epochs]"
            )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: str = WORD_COUNT
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch``, ``position`` and ``source_weight``.

    ``docs`` must have ``doc_id``, ``source`` and any columns used by the ``tokens`` expression. Ordering
    by ``position`` (0 to 1) spreads each source's blocks evenly over the run. A source never
    exceeds its quota, and any shortfall is less than the token count of its next document.

    A null source is treated as a regular source. Null or empty texts count as zero tokens and are
    sampled with their block. Sources without tokens are dropped, so empty input returns no rows.
    Rows with the same source and id, including null ids, are all counted and are kept or dropped
    together. Input columns with the same name as an added column are overwritten.
    """
    plan = plan_mixture(docs, target, tokens)
    passthrough_cols = [
        identifier(name) for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    keyed_docs = docs.selectExpr(
        f"struct({', '.join(passthrough_cols)}) AS doc", _SOURCE_KEY_EXPR, _draw(target)
    )
    in_last_epoch = f"rest > 0 AND array({_shuffle_slot('epochs', target)}, draw) < array(cut_slot, cut_draw)"
    sampled = skew_aware_join(keyed_docs, plan, ["origin"], "inner").selectExpr(
        "*",
        f"posexplode(array_repeat(0, int(epochs) + int({in_last_epoch}))) AS (epoch, unused)",
    )
    total_blocks = "epochs * blocks + if(rest > 0, cut_slot + 1, 0)"
    position = (
        f"(epoch * blocks + {_shuffle_slot('epoch', target)} + 0.5D) / ({total_blocks})"
    )
    return sampled.selectExpr(
        "doc.*", "epoch", f"{position} AS position", "weight AS source_weight"
    )


def plan_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: str = WORD_COUNT
) -> DataFrame:
    """Build a sampling plan with one row per source (``origin.source``) that has tokens.

    Each row holds the source's ``tokens``, ``exponent``, ``weight`` and ``quota``, the number of
    full ``epochs``, and the cutoff of the partial epoch that samples the remaining quota (``rest``).
    """
    with StagingArea(docs.sparkSession) as staging:
        doc_sizes = staging.stage(
            docs.selectExpr(
                _SOURCE_KEY_EXPR,
                _draw(target),
                f"bigint(greatest({tokens}, 0)) AS size",
            )
        )
        totals = summarize(
            doc_sizes, ["origin"], "sum(size) AS tokens", "count(*) AS documents"
        )
        quotas = staging.stage(
            _compute_quotas(staging.stage(totals.filter("tokens > 0")), target)
        )
        doc_slots = skew_aware_join(doc_sizes, quotas, ["origin"], "inner").selectExpr(
            "origin",
            "draw",
            "size",
            "rest",
            f"{_shuffle_slot('epochs', target)} AS slot",
        )
        cutoff_blocks = _first_overflow_group(doc_slots, "slot")
        candidates = skew_aware_join(
            doc_slots.drop("rest"), cutoff_blocks, ["origin", "slot"], "inner"
        )
        cutoffs = _first_overflow_group(candidates, "slot", "draw").selectExpr(
            "origin", "slot AS cut_slot", "draw AS cut_draw"
        )
        return staging.keep(quotas.join(cutoffs, "origin"))


def _compute_quotas(totals: DataFrame, target: MixTarget) -> DataFrame:
    exponent = literal(_bisect_exponent(totals, target))
    total_tokens, normalizer = totals.selectExpr(
        "sum(tokens)", f"sum(pow(tokens, {exponent}))"
    ).first()
    weighted = totals.selectExpr(
        "origin",
        "tokens",
        "shiftleft(1L, int(ceil(log2(documents) / 2))) AS blocks",
        f"{exponent} AS exponent",
        f"pow(tokens, {exponent}) / {literal(normalizer)} AS weight",
    )
    quota = (
        f"bigint(round(weight * {literal(float(target.budget * (total_tokens or 0)))}))"
    )
    return weighted.selectExpr(
        "*",
        f"{quota} AS quota",
        f"{quota} div tokens AS epochs",
        f"{quota} % tokens AS rest",
    )


def _bisect_exponent(totals: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent that keeps entropy and epochs within their limits. Both decrease as it grows."""
    entropy = "ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass)"
    epochs = f"{literal(float(target.budget))} * sum(tokens) * max(mass / tokens) / sum(mass)"
    within_limits = f"""{entropy} <= {literal(float(target.entropy))} * ln(count(*)) + 1e-12
        AND {epochs} <= {literal(float(target.max_epochs))}"""
    low, step = 0.0, 1.0
    for _ in range(_JOBS):
        step /= _MIDPOINTS
        candidates = totals.selectExpr(
            "tokens", f"explode(sequence(0, {_MIDPOINTS - 1})) AS point"
        ).selectExpr(
            "*", f"pow(tokens, {literal(low)} + point * {literal(step)}) AS mass"
        )
        feasible = [
            is_feasible
            for _, is_feasible in sorted(
                summarize(candidates, ["point"], within_limits).collect()
            )
        ]
        first_feasible = bisect_left(feasible, True)
        if first_feasible == 0:
            return low
        low += (first_feasible - 1) * step
    return low + step


def _draw(target: MixTarget) -> str:
    return f"xxhash64({target.seed}, doc_id) AS draw"


def _shuffle_slot(epoch: str, target: MixTarget) -> str:
    """Return SQL for the position of the row's block in the epoch's shuffled order.

    The block count is a power of two, so any odd stride yields a permutation.
    """
    stride, shift = (
        f"pmod(xxhash64({target.seed}, origin, bigint({epoch}), {n}), blocks)"
        for n in (1, 2)
    )
    return f"pmod(pmod(draw, blocks) * ({stride} | 1) + {shift}, blocks)"


def _first_overflow_group(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return each source's first group by ``order_cols`` that overflows ``rest``, with the quota remaining for it."""
    groups = summarize(df, ["origin", "rest", *order_cols], "sum(size) AS size")
    preceding_size = (
        f"sum(size) OVER (PARTITION BY origin ORDER BY {', '.join(order_cols)}) - size"
    )
    remaining_quotas = groups.selectExpr(
        "origin", *order_cols, "size", f"rest - ({preceding_size}) AS rest"
    )
    return remaining_quotas.filter("rest >= 0 AND size > rest").drop("size")
