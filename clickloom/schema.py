"""Column names and schemas of the click tables."""

CODE_COLUMNS = ("ip", "app", "device", "os", "channel")
CLICK_COLUMNS = (*CODE_COLUMNS, "click_time")
TIME_FEATURES = ("hour", "day")
LABEL = "is_attributed"

# Best available proxy for a unique device ID in the logs.
DEVICE_KEY = ("ip", "device", "os")

# Categorical predictors. `ip` stays numeric because of its high cardinality.
CATEGORICAL = ("app", "device", "os", "channel", "hour", "day")

# Default seed for all random operations.
SEED = 3655

_CLICK_FIELDS_DDL = "ip bigint, app bigint, device bigint, os bigint, channel bigint, click_time timestamp_ntz"

TABLE_SCHEMAS = {
    "train_clicks": f"row_id bigint, {_CLICK_FIELDS_DDL}, attributed_time timestamp_ntz, is_attributed int",
    "test_clicks": f"click_id bigint, {_CLICK_FIELDS_DDL}",
    "click_feed": f"click_id bigint, {_CLICK_FIELDS_DDL}, logged_time timestamp_ntz",
    "click_file_lines": "file_name string, line_no bigint, line_text string",
    "install_reports": (
        "report_id bigint, click_id bigint, is_attributed int, "
        "attributed_time timestamp_ntz, reported_time timestamp_ntz"
    ),
}
