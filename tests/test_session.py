from contextlib import ExitStack

from wickline.session import configured

CONFIG_KEY = "spark.wickline.example"


def test_config_is_restored_when_overlapping_contexts_exit_out_of_order(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(configured(spark, {CONFIG_KEY: 1}))
        second.enter_context(configured(spark, {CONFIG_KEY: 2}))
        first.close()
        assert spark.conf.get(CONFIG_KEY) == "2"
    assert spark.conf.get(CONFIG_KEY, None) is None
