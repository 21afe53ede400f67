"""Eight hand-worked raw rows on one morning; all values are made up for the tests.

Every column not listed holds one valid constant.  ``as_of`` is 12:00:00 and
the live window 15 minutes.
"""

AS_OF = "2026-03-30 12:00:00"
D = "2026-03-30 "

ROWS = [
    # superseded by the next row
    dict(env="prod", event_id="e1", event_ts=D + "11:50:10", ingested_at=D + "11:50:15", merchant_id="M0001",
         auth_status="DECLINED", decline_code="DO_NOT_HONOR", auth_latency_ms=49, amount="99.99"),
    # the latest copy wins
    dict(env="prod", event_id="e1", event_ts=D + "11:50:10", ingested_at=D + "11:50:45", merchant_id="M0001",
         auth_status="APPROVED", auth_latency_ms=50, amount="100.00"),
    # same id in another environment
    dict(env="dev", event_id="e1", event_ts=D + "11:50:20", ingested_at=D + "11:50:25", merchant_id="M0001",
         auth_status="APPROVED", auth_latency_ms=100, amount="999.99"),
    # start of the current period
    dict(env="prod", event_id="e2", event_ts=D + "11:45:00", ingested_at=D + "11:45:05", merchant_id="M0002",
         auth_status="DECLINED", decline_code="ISSUER_UNAVAILABLE", auth_latency_ms=300, amount="1000.00"),
    # a timeout is not a decline
    dict(env="prod", event_id="e3", event_ts=D + "11:59:50", ingested_at=D + "11:59:55", merchant_id="M0001",
         auth_status="TIMEOUT", decline_code="TIMEOUT", auth_latency_ms=1000, amount="10.00"),
    # end of the previous period
    dict(env="prod", event_id="e4", event_ts=D + "11:44:59", ingested_at=D + "11:45:04", merchant_id="M0001",
         auth_status="APPROVED", auth_latency_ms=200, amount="20.00"),
    # start of the previous period
    dict(env="prod", event_id="e5", event_ts=D + "11:30:00", ingested_at=D + "11:30:05", merchant_id="M0001",
         auth_status="DECLINED", decline_code="STOLEN_CARD", auth_latency_ms=500, amount="30.00"),
    # outside the two-hour horizon
    dict(env="prod", event_id="e6", event_ts=D + "09:59:59", ingested_at=D + "10:00:04", merchant_id="M0003",
         auth_status="ERROR", decline_code="SYSTEM_ERROR", auth_latency_ms=999, amount="40.00"),
]
