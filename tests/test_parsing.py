"""Message decoding on hand-made payloads, including broken ones.

All payloads here are made up for the tests.
"""

import datetime
from shelfmark.operators import loan_events as le
from shelfmark.schemas import TOPIC_MESSAGE

T0 = datetime.datetime(2024, 1, 1, 0, 0, 0)


def _messages(spark, payloads):
    rows = [(i, 0, T0, None, None if p is None else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_loan_payloads(spark):
    payloads = [
        '{"user_id":1,"book_id":5,"timestamp":1704067210}',
        '{"user_id":1,"book_id":"5","timestamp":1704067210}',
        '{"user_id":1,"book_id":5,"timestamp":2147483648}',
        '{"user_id":1,"book_id":5}',
        '{"user_id":null,"book_id":5,"timestamp":1704067210}',
        'junk',
        '{"book_id": 7, "timestamp": 1704067210, "user_id": "3", "note": "x"}',
        '{"user_id":1,"book_id":5.0,"timestamp":1704067210}',
        '{"user_id":1,"book_id":"b-5","timestamp":1704067210}',
        '{"user_id":-2,"book_id":5,"timestamp":1704067210}',
        '{"user_id":1,"book_id":"-5","timestamp":1704067210}',
        '{"user_id":1,"book_id":99999999999999999999,"timestamp":1704067210}',
        '[1, 2]',
        'null',
        None,
        '  {"user_id":1,"book_id":5,"timestamp":"1704067210"}',
    ]
    got = {r.msg_offset: r for r in le.parse_loan_events(_messages(spark, payloads)).collect()}
    reasons = [got[i].reject_reason for i in range(len(payloads))]
    assert reasons == [None, None, None, "no_time", "no_user", "malformed", None, "no_book",
                       "no_book", None, "no_book", "no_book", "malformed", "malformed",
                       "malformed", None]
    assert got[0].loan_ts == datetime.datetime(2024, 1, 1, 0, 0, 10)
    assert got[1].book_id == 5
    assert got[2].loan_ts == datetime.datetime(2038, 1, 19, 3, 14, 8)
    assert got[6].user_id == 3 and got[6].book_id == 7
    assert got[9].user_id == -2


def test_redeliveries_collapse_but_equal_payloads_stay(spark):
    payload = b'{"user_id":1,"book_id":5,"timestamp":1704067210}'
    rows = [(1, 0, T0, None, payload), (1, 0, T0, None, payload), (2, 0, T0, None, payload)]
    df = spark.createDataFrame(rows, TOPIC_MESSAGE)
    assert le.accepted_loan_events(df).count() == 2
    quality = {r.outcome: r.message_count for r in le.loan_message_quality(df).collect()}
    assert quality == {"accepted": 2, "redelivered": 1}


def test_only_one_json_object_is_accepted(spark):
    good = '{"user_id":1,"book_id":5,"timestamp":1704067210}'
    payloads = [good, good + " x", good + good, good + "," + good, good.replace('"', "'"),
                good.replace("5", "NaN", 1), good.replace("5", '"5\\n"', 1), "", " " + good + "\n"]
    rows = _messages(spark, payloads).collect()
    broken = [(len(rows), 0, T0, None, b'{"user_id":1,"book_id":5,"timestamp":1704067210,"n":"\xff"}')]
    messages = spark.createDataFrame([tuple(r) for r in rows] + broken, TOPIC_MESSAGE)
    got = {r.msg_offset: r.reject_reason for r in le.parse_loan_events(messages).collect()}
    assert [got[i] for i in range(len(got))] == [
        None, "malformed", "malformed", "malformed", "malformed", "malformed", "no_book", "malformed",
        None, "malformed"]
