"""Query plan tests for the columns shuffled by SCD Type 2 operators. All data is synthetic."""

import re

import pytest

from cardmart.operators import scd2
from cardmart.plans.cleansing import cleanse
from cardmart.plans.dimensions import CARD
from cardmart.storage.scratch import materialize
from tests import samples


@pytest.fixture
def extract(spark):
    return materialize(
        CARD.attributes(
            cleanse(
                samples.make_raw_df(spark, "raw_cards", [samples.card()]), CARD.entity
            )
        )
    )


def assert_values_are_copied_only_after_the_shuffle(df, capsys):
    df.explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "struct(" in post_shuffle_plan and "struct(" not in pre_shuffle_plan


def test_derive_history_shuffles_each_value_once(extract, capsys):
    assert_values_are_copied_only_after_the_shuffle(
        scd2.derive_history(extract, CARD.policy), capsys
    )


def test_merge_shuffles_each_value_once(warehouse, extract, capsys):
    merged_df = scd2.merge_extract(
        warehouse.table(CARD.table).read_open(),
        extract,
        CARD.policy,
        samples.JANUARY,
        0,
    )
    assert_values_are_copied_only_after_the_shuffle(merged_df, capsys)


def assert_no_stripes_are_shuffled(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "_stripe" in columns for columns in exchange_inputs
    )


def test_merge_computes_key_buckets_after_shuffle(warehouse, extract, capsys):
    merged_df = scd2.merge_extract(
        warehouse.table(CARD.table).read_open(),
        extract,
        CARD.policy,
        samples.JANUARY,
        0,
    )
    assert_no_stripes_are_shuffled(merged_df, capsys)
