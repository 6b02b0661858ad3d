"""Pseudonyms for released claims and events. Secrets and ids are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from claimgate import jobs
from claimgate.functions import domains as D
from claimgate.operators.sharing import pseudonym, shareable_events, with_pseudonyms
from claimgate.sources.tables import ClaimTables
from tests.compare import spark_rows

IDS = ["CLM1", "clm1", " CLM1", "", "é€😀", None, "CLM1"]


@pytest.mark.parametrize("secret", ["short", "k" * 64, "long " * 30])
def test_pseudonyms_are_keyed_digests(spark, secret):
    found = spark.createDataFrame([(x,) for x in IDS], "claim_id string").select("claim_id", pseudonym("claim_id", secret).alias("p"))
    for row in found.collect():
        text = row["claim_id"]
        expected = text if text is None else hmac.new(secret.encode(), b"claim_id\0" + text.encode(), hashlib.sha256).hexdigest()
        assert row["p"] == expected


def test_columns_and_secrets_have_their_own_pseudonyms(spark):
    rows = spark.createDataFrame([("A", "A", "note")], "claim_id string, policy_id string, note string")
    one, other = with_pseudonyms(rows, "one").first(), with_pseudonyms(rows, "other").first()
    assert len({one["claim_id"], one["policy_id"], other["claim_id"], other["policy_id"]}) == 4
    assert shareable_events(rows, "one").columns == ["claim_id", "policy_id"]
    with pytest.raises(ValueError):
        pseudonym("claim_id", "")


def test_released_claims_differ_only_in_their_ids(spark, data_dir):
    state = ClaimTables(spark, f"{data_dir}/odd").claim_state
    released = jobs.shareable_claims(spark, f"{data_dir}/odd", "made-up secret")
    ids = ["claim_id", "policy_id", "customer_id"]
    expected = state.select(*[pseudonym(c, "made-up secret").alias(c) if c in ids else F.col(c) for c in D.STATE_COLUMNS])
    assert released.columns == D.STATE_COLUMNS
    assert sorted(spark_rows(released, D.STATE_COLUMNS), key=str) == sorted(spark_rows(expected, D.STATE_COLUMNS), key=str)
