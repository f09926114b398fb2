"""Explorer answers and chain-head polls with every kind of body (all made up for the test)."""

from __future__ import annotations

import datetime as dt

from paytally.settings import DEFAULT_CONTRACT
from paytally.sources import schemas
from paytally.sources.heads import chain_head, rejected_polls
from paytally.sources.responses import failed_ranges, response_classify, response_landing

T = dt.datetime(2024, 1, 1)
W = "0x" + "aa" * 20
ELEM = '{"hash":"0x01","blockNumber":"101","timeStamp":"1704067200","from":"0xF","to":"0xA","value":"5",' \
       '"gasUsed":"1","contractAddress":"0xC"}'

BODIES = [
    # id, http, body, outcome, n
    (1, 200, '{"status":"1","message":"OK","result":[' + ELEM + "," + ELEM + "]}", "ok", 2),
    (2, 200, '{"status":"1"}', "ok", 0),
    (3, 200, '{"status":"1","result":null}', "ok", 0),
    (4, 200, '{"status":"1","result":"oops"}', "error", 0),
    (5, 200, '{"status":1,"result":[]}', "error", 0),
    (6, 200, '{"status":"0","message":"No transactions found","result":[]}', "empty", 0),
    (7, 200, '{"status":"0","message":"Max rate limit reached"}', "rate_limited", 0),
    (8, 200, '{"status":"0","message":"NOTOK","result":"rate limit"}', "error", 0),
    (9, 200, "<html>bad gateway</html>", "error", 0),
    (10, 200, '{"status":"1","result":[', "error", 0),
    (11, 200, None, "error", 0),
    (12, 503, '{"status":"1","result":[]}', "http_error", 0),
    (13, 200, '["status","1"]', "error", 0),
]


def _responses(spark, rows, wallet=W, lo=100, hi=200):
    data = [(rid, wallet.upper().replace("0X", "0x"), DEFAULT_CONTRACT, 8453, lo, hi, http, body,
             T + dt.timedelta(minutes=rid)) for rid, http, body, *_ in rows]
    return spark.createDataFrame(data, schemas.RESPONSES)


def test_classification(spark):
    got = {r.response_id: (r.outcome, r.n_transfers, r.wallet) for r in response_classify(_responses(spark, BODIES)).collect()}
    assert got == {rid: (outcome, n, W) for rid, _, _, outcome, n in BODIES}


def test_landing_keeps_text_as_given(spark):
    rows = response_landing(_responses(spark, BODIES)).collect()
    assert [(r.response_id, r.position) for r in rows] == [(1, 0), (1, 1)]
    assert (rows[0].blockNumber, rows[0].value, rows[0].contract, rows[0].chain_id) == ("101", "5", "0xC", 8453)


def test_owed_ranges_close_when_covered(spark):
    rows = [(1, 200, '{"status":"0","message":"Max rate limit reached"}'),
            (2, 503, None),
            (3, 200, '{"status":"0","message":"NOTOK"}')]
    data = [(1, W, DEFAULT_CONTRACT, 8453, 100, 200, 200, rows[0][2], T),
            (2, W, DEFAULT_CONTRACT, 8453, 100, 200, 503, None, T + dt.timedelta(minutes=1)),
            (3, W, DEFAULT_CONTRACT, 8453, 300, 400, 200, rows[2][2], T),
            # a later, wider successful answer covers 300..400 but not 100..200
            (4, W, DEFAULT_CONTRACT, 8453, 250, 450, 200, '{"status":"1","result":[]}', T),
            (5, W, "0x" + "12" * 20, 8453, 100, 200, 200, '{"status":"1","result":[]}', T)]
    owed = failed_ranges(spark.createDataFrame(data, schemas.RESPONSES)).collect()
    assert [(r.from_block, r.to_block, r.reason, r.attempts) for r in owed] == [(100, 200, "http_error", 2)]


def test_chain_head_rejects_bad_polls(spark):
    polls = [(1, 8453, 200, '{"jsonrpc":"2.0","result":"0xD2"}'),
             (2, 8453, 200, '{"jsonrpc":"2.0","result":"0xd3","error":null}'),
             (3, 8453, 200, '{"jsonrpc":"2.0","result":"0x"}'),
             (4, 8453, 200, '{"jsonrpc":"2.0","result":"0xZZ"}'),
             (5, 8453, 200, '{"jsonrpc":"2.0","error":{"message":"busy"},"result":"0xff"}'),
             (6, 8453, 429, '{"jsonrpc":"2.0","result":"0xfff"}'),
             (7, 8453, 200, '{"jsonrpc":"2.0","result":211}'),
             (8, 84532, 200, "<html></html>")]
    df = spark.createDataFrame([(i, c, h, b, T) for i, c, h, b in polls], schemas.HEAD_RESPONSES)
    got = {r.chain_id: (r.head_block, r.valid_polls, r.rejected_polls) for r in chain_head(df).collect()}
    assert got == {8453: (211, 2, 5), 84532: (None, 0, 1)}
    reasons = {r.poll_id: r.reason for r in rejected_polls(df).collect()}
    assert reasons == {3: "bad_result", 4: "bad_result", 5: "error_member", 6: "http_status", 7: "bad_result",
                       8: "not_json_object"}
