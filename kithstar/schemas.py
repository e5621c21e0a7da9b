"""Schemas of the library's input tables.

String ids are compared bytewise, so "10" sorts before "2" and "07" does not equal "7". Any column
may be null and any row may be duplicated, except that the two change logs always have a non-null
event id and arrival time, and log rows with the same event id are exact duplicates. The same holds
for moderator verdicts, with their case id and decision time.
"""

LINES_SCHEMA = "raw_line string"
ADJACENCY_SCHEMA = "user_id string, friends array<string>"
REVIEWS_SCHEMA = "review_id string, user_id string, business_id string, stars double"
BUSINESSES_SCHEMA = "business_id string, full_address string, categories string"
PAIR_REQUESTS_SCHEMA = "user1 string, user2 string"
LOCALITIES_SCHEMA = "locality string"

_CDC_FIELDS = "change_type string, changed_at timestamp, received_at timestamp"
REVIEW_FEED_SCHEMA = f"event_id bigint, {REVIEWS_SCHEMA}, {_CDC_FIELDS}"
FRIEND_CHANGES_SCHEMA = (
    f"change_id bigint, user_id string, friend_id string, {_CDC_FIELDS}"
)
ACCOUNT_VERDICTS_SCHEMA = (
    "case_id bigint, user_id string, verdict string, decided_at timestamp"
)

TABLE_SCHEMAS = {
    "account_verdicts": ACCOUNT_VERDICTS_SCHEMA,
    "adjacency": ADJACENCY_SCHEMA,
    "adjacency_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
    "businesses": BUSINESSES_SCHEMA,
    "friend_changes": FRIEND_CHANGES_SCHEMA,
    "localities": LOCALITIES_SCHEMA,
    "pair_requests": PAIR_REQUESTS_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
}
