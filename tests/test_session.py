"""Check that jobs restore the caller's Spark session configuration."""

from contextlib import ExitStack

from boursework.operators.prices.fields import ALLOW_DUPLICATE_KEYS_CONF
from boursework.session import switched_on


def test_conf_stays_enabled_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with switched_on(spark, ALLOW_DUPLICATE_KEYS_CONF):
            stack.enter_context(switched_on(spark, ALLOW_DUPLICATE_KEYS_CONF))
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "true"
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
