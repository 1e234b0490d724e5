import math
import re
from collections import Counter

import pytest

from geosluice.llm.mixing import MixTarget, mix_sources, plan_mixture
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import get_physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SOURCES = ["web"] * 3_000 + ["books"] * 400 + [None] * 100 + ["code"] * 40
ROWS = [(n, source, "word " * (1 + n % 9)) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = sum(
    (Counter({source: len(text.split())}) for _, source, text in ROWS), Counter()
)


def weights(exponent):
    return {
        source: n_tokens**exponent / sum(n**exponent for n in TOKENS_BY_SOURCE.values())
        for source, n_tokens in TOKENS_BY_SOURCE.items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SOURCE_DOCUMENT_SCHEMA)


def test_exponent_achieves_target_entropy(docs):
    plan = plan_mixture(docs, MixTarget(entropy=0.8, max_epochs=100)).collect()
    assert {row.origin.source: row.weight for row in plan} == pytest.approx(
        weights(plan[0].exponent)
    )
    assert -sum(row.weight * math.log(row.weight, 4) for row in plan) == pytest.approx(
        0.8, abs=1e-6
    )


def test_respects_max_epochs_and_fills_quotas_with_full_and_partial_epochs(docs):
    mixed_df = mix_sources(docs, MixTarget(entropy=1, max_epochs=3.5, budget=0.5))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mixed_df)
    )
    rows = mixed_df.collect()
    for source, n_tokens in TOKENS_BY_SOURCE.items():
        source_rows = [row for row in rows if row.source == source]
        quota = round(source_rows[0].source_weight * TOKENS_BY_SOURCE.total() / 2)
        assert quota - 9 < sum(len(row.text.split()) for row in source_rows) <= quota
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            quota // n_tokens,
            quota // n_tokens + 1,
        }
        sorted_rows = sorted(source_rows, key=lambda row: row.position)
        assert [row.epoch for row in sorted_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert 0 < sorted_rows[0].position < 0.1 and 0.9 < sorted_rows[-1].position < 1
    assert source == "code" and quota == pytest.approx(3.5 * n_tokens, abs=1)
    assert (
        len(
            {
                tuple(row.doc_id for row in sorted_rows if row.epoch == epoch)
                for epoch in range(3)
            }
        )
        == 3
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_sample(df, seed):
        return sorted(
            mix_sources(df, MixTarget(seed=seed))
            .select("doc_id", "epoch", "position")
            .collect()
        )

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(7), 1)
        != collect_sample(docs, 2)
    )


def test_identity_mixture_keeps_edge_case_rows_once(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, None, ""),
        (4, None, "w " * 99_999),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (5, "wordless", " ")], SOURCE_DOCUMENT_SCHEMA)
    )
    mixed_df = mix_sources(docs, MixTarget(entropy=0))
    assert Counter(
        row[:3] for row in mixed_df.where("epoch = 0 AND tokens = 'other'").collect()
    ) == Counter(rows)
    assert sorted(mixed_df.columns) == sorted(
        ["doc_id", "source", "text", *CONFLICTING_COLUMNS, "position", "source_weight"]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(spark.createDataFrame([], SOURCE_DOCUMENT_SCHEMA)).collect() == []
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)
