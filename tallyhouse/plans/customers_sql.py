"""DuckDB reference queries over the raw tables for the expected output of the customer dimension jobs."""

_CHANGED_AT = "coalesce(update_dt, load_dt)"
_WINDOW = "BETWEEN TIMESTAMP '2024-03-25' AND TIMESTAMP '2024-04-01'"
_CUSTOMER_TIEBREAKERS = """c_customer_id c_current_cdemo_sk c_current_hdemo_sk c_current_addr_sk c_salutation c_first_name
    c_last_name c_birth_country c_email_address update_dt"""
_ADDRESS_TIEBREAKERS = "ca_street_name ca_city ca_state ca_country update_dt"

_RAW_CUSTOMER_COLUMNS = "c_customer_sk, c_customer_id, c_salutation, c_first_name, c_last_name, c_birth_country, c_email_address"
_CUSTOMER_COLUMNS = "customer_sk, customer_id, customer_salutation, first_name, last_name, birth_country, email_address"
_ADDRESS_COLUMNS = "customer_address_sk, street_name, city, state, country"
_CUSTOMER_TIMESTAMPS = "customer_load_dt, customer_update_dt"
_ADDRESS_TIMESTAMPS = "address_load_dt, address_update_dt"


def _loaded_before_sql(day: str) -> str:
    return f"(load_dt IS NULL OR load_dt < TIMESTAMP '{day}')"


def _is_latest_sql(partition_by: str, tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST"
        for column in [_CHANGED_AT, "load_dt", *tiebreakers.split()]
    )
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _latest_records_sql(table: str, key: str, tiebreakers: str, condition: str) -> str:
    return f"SELECT * FROM {table} WHERE {condition} QUALIFY {key} IS NULL OR {_is_latest_sql(key, tiebreakers)}"


def dimension_sql(source_query: str) -> str:
    """Build a query that maps raw customer rows to the dimension schema."""
    return f"""
    SELECT * FROM (SELECT {_RAW_CUSTOMER_COLUMNS}, load_dt, update_dt FROM ({source_query})) AS t({_CUSTOMER_COLUMNS}, {_CUSTOMER_TIMESTAMPS})
    """


def customers_sql(condition: str) -> str:
    """Build the query for a deduplicated batch of the customer rows matching ``condition``."""
    return dimension_sql(
        _latest_records_sql(
            "customer_data", "c_customer_sk", _CUSTOMER_TIEBREAKERS, condition
        )
    )


def customers_with_addresses_sql(
    customer_condition: str, address_condition: str
) -> str:
    """Build the batch query that left joins customers to addresses, each filtered by its condition and deduplicated."""
    return f"""
    SELECT * FROM (
        SELECT {_RAW_CUSTOMER_COLUMNS}, place.* EXCLUDE (load_dt, update_dt),
               person.load_dt, person.update_dt, place.load_dt, place.update_dt
        FROM ({_latest_records_sql("customer_data", "c_customer_sk", _CUSTOMER_TIEBREAKERS, customer_condition)}) AS person
        LEFT JOIN ({_latest_records_sql("customer_address_data", "ca_address_sk", _ADDRESS_TIEBREAKERS, address_condition)}) AS place
            ON ca_address_sk = c_current_addr_sk
    ) AS t({_CUSTOMER_COLUMNS}, {_ADDRESS_COLUMNS}, {_CUSTOMER_TIMESTAMPS}, {_ADDRESS_TIMESTAMPS})
    """


def _merge_batches_sql(*batches: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT *, {run_no} AS run FROM ({batch})"
        for run_no, batch in enumerate(batches)
    )
    return f"""
    SELECT * EXCLUDE (run) FROM ({union_sql})
    QUALIFY customer_sk IS NULL OR run = max(run) OVER (PARTITION BY customer_sk)
    """


def _watermark_sql(prefix: str, query: str) -> str:
    return f"(SELECT ifnull(max(ifnull({prefix}_update_dt, {prefix}_load_dt)), TIMESTAMP '1900-01-01') FROM ({query}))"


CUSTOMER_DAILY_LOAD_SQL = _merge_batches_sql(
    customers_sql(_loaded_before_sql("2024-03-31")),
    customers_sql(f"{_CHANGED_AT}::DATE = '2024-03-31'"),
)

CUSTOMER_DAILY_FULL_REFRESH_SQL = customers_sql("true")

_BACKFILL_DAYS = [
    "2024-03-27",
    "2024-03-28",
    "2024-03-29",
    "2024-03-30",
    "2024-03-31",
    "2024-04-01",
    "2024-04-02",
]
_BACKFILL_RUNS = [customers_sql(_loaded_before_sql(_BACKFILL_DAYS[0]))]
_BACKFILL_RUNS += [
    customers_sql(f"{_CHANGED_AT}::DATE = '{day}'") for day in _BACKFILL_DAYS
]

CUSTOMER_DAILY_BACKFILL_SQL = _merge_batches_sql(*_BACKFILL_RUNS)

CUSTOMER_MERGE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT DATE '{day}' AS run_day,
           (SELECT count(*) FROM customer_data WHERE {_CHANGED_AT}::DATE = '{day}') AS source_rows,
           count(batch.customer_sk) - count(kept.customer_sk) AS inserted,
           count(kept.customer_sk) FILTER (batch IS DISTINCT FROM kept) AS updated,
           count(kept.customer_sk) FILTER (batch IS NOT DISTINCT FROM kept) AS unchanged,
           count(*) - count(batch.customer_sk) AS null_key_rows,
           (SELECT count(*) FROM ({_merge_batches_sql(*_BACKFILL_RUNS[: run_no + 1])})) AS rows_after
    FROM ({_BACKFILL_RUNS[run_no]}) AS batch
    LEFT JOIN ({_merge_batches_sql(*_BACKFILL_RUNS[:run_no])}) AS kept ON kept.customer_sk = batch.customer_sk
    """ for run_no, day in enumerate(_BACKFILL_DAYS, start=1))

_INITIAL_LOAD_FILTER = _loaded_before_sql("2024-03-25")
_INITIAL_CUSTOMERS = customers_sql(_INITIAL_LOAD_FILTER)
_INITIAL_CUSTOMERS_WITH_ADDRESSES = customers_with_addresses_sql(
    _INITIAL_LOAD_FILTER, _INITIAL_LOAD_FILTER
)

CUSTOMER_LOAD_SINCE_MARK_SQL = _merge_batches_sql(
    _INITIAL_CUSTOMERS,
    customers_sql(f"{_CHANGED_AT} > {_watermark_sql('customer', _INITIAL_CUSTOMERS)}"),
)

CUSTOMER_ADDRESS_LOAD_SQL = _merge_batches_sql(
    _INITIAL_CUSTOMERS_WITH_ADDRESSES,
    customers_with_addresses_sql(
        f"{_CHANGED_AT} {_WINDOW}", f"{_CHANGED_AT} {_WINDOW}"
    ),
)

CUSTOMER_ADDRESS_FULL_REFRESH_SQL = customers_with_addresses_sql("true", "true")

CUSTOMER_LOAD_WITH_LOOKBACK_SQL = _merge_batches_sql(
    _INITIAL_CUSTOMERS_WITH_ADDRESSES,
    customers_with_addresses_sql(
        f"{_CHANGED_AT} + INTERVAL 48 HOURS >= {_watermark_sql('address', _INITIAL_CUSTOMERS_WITH_ADDRESSES)}",
        "true",
    ),
)

CUSTOMER_ADDRESS_AFFECTED_LOAD_SQL = _merge_batches_sql(
    f"SELECT *, 1 AS last_run FROM ({_INITIAL_CUSTOMERS_WITH_ADDRESSES}) WHERE customer_sk IS NOT NULL",
    f"""SELECT *, 2 AS last_run FROM ({CUSTOMER_ADDRESS_FULL_REFRESH_SQL})
    WHERE customer_sk IS NOT NULL AND (ifnull(customer_update_dt, customer_load_dt) {_WINDOW}
                                       OR ifnull(address_update_dt, address_load_dt) {_WINDOW})""",
)

_SELECT_STRUCTS = f"""SELECT customer_sk, customer_address_sk, struct_pack({_CUSTOMER_COLUMNS}, {_CUSTOMER_TIMESTAMPS}) AS person,
    struct_pack({_ADDRESS_COLUMNS}, {_ADDRESS_TIMESTAMPS}) AS place"""

CUSTOMER_ADDRESS_DRIFT_SQL = f"""
SELECT r.customer_sk,
       CASE WHEN m.customer_sk IS NULL THEN 'missing'
            WHEN m.person IS DISTINCT FROM r.person THEN 'customer_stale'
            WHEN m.customer_address_sk IS NULL AND r.customer_address_sk IS NOT NULL THEN 'address_lost'
            WHEN m.place IS DISTINCT FROM r.place THEN 'address_stale' END AS reason,
       m.customer_address_sk AS merged_address_sk, r.customer_address_sk AS refreshed_address_sk
FROM ({_SELECT_STRUCTS} FROM ({CUSTOMER_ADDRESS_FULL_REFRESH_SQL})) AS r
LEFT JOIN ({_SELECT_STRUCTS} FROM ({CUSTOMER_ADDRESS_LOAD_SQL})) AS m ON m.customer_sk = r.customer_sk
WHERE r.customer_sk IS NOT NULL AND reason IS NOT NULL
"""

_TIMESTAMPED_CUSTOMERS = f"SELECT * FROM customer_data WHERE c_customer_sk IS NOT NULL AND {_CHANGED_AT} IS NOT NULL"

CUSTOMER_VERSION_HISTORY_SQL = f"""
SELECT {_CUSTOMER_COLUMNS}, ifnull(customer_update_dt, customer_load_dt) AS valid_from,
       lead(valid_from) OVER (PARTITION BY customer_sk ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
FROM ({dimension_sql(f"{_TIMESTAMPED_CUSTOMERS} QUALIFY " + _is_latest_sql(f"c_customer_sk, {_CHANGED_AT}", _CUSTOMER_TIEBREAKERS))})
"""

CUSTOMER_MERGE_CONFLICTS_SQL = f"""
SELECT change_date, customer_sk, count(*) AS batch_rows, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT whole_row) FILTER (is_latest) > 1 AS tied
FROM (
    SELECT {_CHANGED_AT}::DATE AS change_date, c_customer_sk AS customer_sk, stamped AS whole_row,
           {_CHANGED_AT} = max({_CHANGED_AT}) OVER (PARTITION BY change_date, customer_sk) AS is_latest
    FROM ({_TIMESTAMPED_CUSTOMERS}) AS stamped
)
GROUP BY change_date, customer_sk
HAVING count(*) > 1
"""

LATE_CHANGE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, change_date, count(*) AS changed_rows, count(*) FILTER (days >= 1) AS late_rows,
           count(*) FILTER (days >= 3) AS beyond_lookback_rows, greatest(max(days), 0) AS max_days_late
    FROM (SELECT {_CHANGED_AT}::DATE AS change_date, load_dt::DATE - change_date AS days
          FROM {table} WHERE load_dt IS NOT NULL)
    GROUP BY change_date
    """ for table in ("customer_data", "customer_address_data"))
