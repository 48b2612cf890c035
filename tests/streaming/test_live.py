import time
from concurrent.futures import ThreadPoolExecutor

from tests import builders
from tests.builders import time_at, frame, make_kline_payload, table
from wickline.operators.indicators import candle_features
from wickline.queries.sql import build_statement
from wickline.streaming.candles import LatestCandlesJob, ParsedMessagesJob
from wickline.streaming.control import StreamControl


def make_subscriptions_df(spark):
    return frame(
        spark,
        "subscriptions",
        [{"symbol": symbol} for symbol in ("aaa", "Bbb", "bbb", "ccc")],
    )


def test_latest_candles_job_can_be_read_and_stopped_while_running(spark, log, folder):
    job = LatestCandlesJob(spark, folder, make_subscriptions_df(spark))
    control = StreamControl(spark, folder)

    def process_and_get_closes(first_seq, *payloads):
        log.land(table("feed_messages", builders.log(payloads, first_seq)))
        query.processAllAvailable()
        return [row.close for row in job.read().orderBy("symbol").collect()]

    assert control.status() == {"state": "never started"}
    assert [row.close for row in job.read().collect()] == [None] * 3
    query = job.start(log.stream(), every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        supervisor = pool.submit(control.supervise, query, poll_seconds=0.2)
        try:
            assert process_and_get_closes(
                1,
                make_kline_payload("AAA", time_at(1), "101"),
                make_kline_payload("BBB", time_at(1), "50"),
            ) == [101, 50, None]
            # Synthetic malformed input: truncated JSON, and a closed-candle message without its taker buy volume.
            ignored_payloads = (
                make_kline_payload("AAA", time_at(2), "105", closed=False),
                '{"s":',
                make_kline_payload("AAA", time_at(2), "7", V=None),
            )
            assert process_and_get_closes(3, *ignored_payloads) == [101, 50, None]
            assert process_and_get_closes(
                6, make_kline_payload("AAA", time_at(0), "98")
            ) == [98, 50, None]
            time.sleep(0.3)
            assert control.request_stop()
            supervisor.result(timeout=60)
        finally:
            query.stop()
    assert control.status()["state"] == "stopped"
    assert tuple(
        job.read().filter("symbol = 'AAA'").select("volume", "taker_buy_base").first()
    ) == (10.5, 4.25)


def test_invalid_messages_are_quarantined_with_their_payload(spark, log, folder):
    log.land(
        table(
            "feed_messages",
            builders.log([make_kline_payload("AAA", time_at(0)), "not JSON", None]),
        )
    )
    job = ParsedMessagesJob(spark, folder, make_subscriptions_df(spark))
    job.catch_up(log.stream())
    assert dict(job.quarantine().select("seq", "payload").collect()) == {
        2: "not JSON",
        3: None,
    }
