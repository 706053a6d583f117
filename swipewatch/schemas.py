"""Constants and schemas for the data exchanged between jobs."""

# Alarm types of the built-in rules.
LIMIT_EXCEEDED = "AMOUNT_LIMIT_EXCEEDED"
ZSCORE_ANOMALY = "AMOUNT_ZSCORE_ANOMALY"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
UNUSUAL_LOCATION = "UNUSUAL_LOCATION"
HIGH_FREQUENCY = "HIGH_FREQUENCY_TRANSACTIONS"
UNKNOWN_TYPE = "UNKNOWN"

# Labels that producers attach to transactions.
NO_LABEL = "NONE"
LOCATION_LABEL = "LOCATION"
OVER_LIMIT_LABEL = "AMOUNT > LIMIT"
SPIKE_LABEL = "AMOUNT SPIKE"
BURST_LABEL = "HIGH FREQUENCY"
LABELS = (NO_LABEL, LOCATION_LABEL, OVER_LIMIT_LABEL, SPIKE_LABEL, BURST_LABEL)

# Topic names.
TRANSACTION_TOPIC = "raw_transactions"
ALARM_TOPIC = "alarms"

POINT_TYPE = "struct<lat:double,lon:double>"

# All fields of the alarm details struct. Each alarm populates only the fields for its own type.
DETAIL_TYPES = {
    "attempted_amount": "double",
    "available_limit": "double",
    "amount": "double",
    "window_mean": "double",
    "window_std": "double",
    "z_score": "double",
    "window_size": "bigint",
    "speed_kmh": "double",
    "previous_location": POINT_TYPE,
    "current_location": POINT_TYPE,
    "frequent_locations": "bigint",
    "note": "string",
    "transaction_count": "bigint",
    "time_window_seconds": "double",
}
DETAILS_TYPE = (
    "struct<"
    + ",".join(f"{name}:{data_type}" for name, data_type in DETAIL_TYPES.items())
    + ">"
)

# JSON payload schemas of the two message types.
TRANSACTION_JSON_SCHEMA = (
    f"card_id string, user_id string, location {POINT_TYPE}, amount double, `limit` double, `timestamp` string, "
    "is_anomaly boolean, anomaly_type string"
)
ALARM_JSON_SCHEMA = (
    f"alarm_type string, card_id string, `timestamp` string, details {DETAILS_TYPE}"
)

ARCHIVED_TRANSACTION_SCHEMA = (
    f"tx_id bigint, card_id string, user_id string, location {POINT_TYPE}, amount double, card_limit double, "
    "ts timestamp, is_anomaly boolean, anomaly_type string, received_at timestamp"
)
TRANSACTION_SCHEMA = (
    "tx_id bigint, card_id string, user_id string, lat double, lon double, amount double, card_limit double, "
    "ts timestamp, is_anomaly boolean, anomaly_type string, received_at timestamp"
)
MESSAGE_SCHEMA = "message_id bigint, topic_partition int, message_key string, payload string, received_at timestamp"
REJECTED_MESSAGE_SCHEMA = "message_id bigint, reason string, payload string"
ENVELOPE_COLUMNS = ("tx_id", "alarm_type", "card_id", "ts")
RAISED_ALARM_SCHEMA = f"tx_id bigint, alarm_type string, card_id string, ts timestamp, details {DETAILS_TYPE}"
STORED_ALARM_SCHEMA = f"alarm_id bigint, alarm_type string, card_id string, ts timestamp, details {DETAILS_TYPE}"
CARD_SCHEMA = (
    f"card_id string, user_id string, card_limit double, home_location {POINT_TYPE}"
)
CARD_STATE_SCHEMA = (
    "card_id string, amounts array<double>, recent_times array<timestamp>, last_ts timestamp, "
    f"last_location {POINT_TYPE}, places array<struct<lat:double,lon:double,visits:bigint>>"
)
