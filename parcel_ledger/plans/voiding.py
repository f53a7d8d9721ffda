"""Jobs that build void work lists from label-only shipments, record the outcomes, and report recovered spend.

A shipment is voided on the carrier's site using its account's login, which is keyed by the last
six characters of the account number. Passwords are only checked for presence.

A single account, agency login or placeholder tracking number can dominate a list, and both the logins
and the saved state are unbounded in size, so joins against them handle hot keys separately. Given a
`target_dir`, the jobs use the void state stored there (bucketed by tracking number) once it exists.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcel_ledger import AS_OF, RUN_TIME
from parcel_ledger.functions.parsing import (
    CARRIER_PREFIX,
    WHITESPACE_CHARS,
    is_date_between,
    glob_to_like_pattern,
    parse_date,
    parse_number,
)
from parcel_ledger.operators.balancing import salt_hot_keys
from parcel_ledger.plans.label_only import (
    MAX_BROADCAST_CANDIDATES,
    classify_calls,
    _mark_missing_calls_as_errors,
)
from parcel_ledger.sources.buckets import look_up, get_latest_per_key, write_bucketed
from parcel_ledger.sources.folders import (
    CSV_OPTIONS,
    MAX_FOLDERS,
    list_current_folders,
    ensure_checkpoint_dir,
    export_path,
    merge_on_read,
    next_write_folder,
    scratch_dir,
    resolve_table_paths,
)
from parcel_ledger.sources.saved_files import LIST_FILE_PATTERN, read_newest_list

log = logging.getLogger(__name__)

ACCOUNT_KEY_LENGTH = 6
CARRIER_NUMBER_LENGTH = 18
SAMPLE_SIZE = 3

# The carrier allows a label to be voided for this many days after its transaction date.
VOIDABLE_DAYS = 90

STATE_SCHEMA = "tracking_number string, status string, updated_at timestamp_ntz, account_number string, error_message string"
ATTEMPT_SCHEMA = (
    "tracking_number string, attempted_at timestamp_ntz, run_started_at timestamp_ntz, account_number string, "
    "username string, login_success boolean, billing_center_success boolean, billing_center_url string, "
    "search_success boolean, dispute_status string, error_message string"
)

# Saved statuses for labels that are void (regardless of who voided them) and for labels that need no retry.
VOIDED_STATUSES = ("voided", "already_voided")
TERMINAL_STATUSES = (*VOIDED_STATUSES, "no_dispute_button")

# Reasons a shipment can't be bulk-voided: its account's history shows no tracking numbers, or only other ones.
EMPTY_PAGE_MESSAGE = "Not visible on filtered page"
NOT_VISIBLE_MESSAGE = (
    "Not visible on filtered page (outside date range or already voided)"
)


def _select_login_per_account(logins: DataFrame) -> DataFrame:
    """Return one row per account key with the most recently entered primary login that has a username and password.

    `username` is null if the account has logins but no usable one. Accepts the source table or its password-free copy.
    """
    has_password = (
        F.col("has_password")
        if "has_password" in logins.columns
        else F.col("carrier_password").isNotNull()
    )
    is_usable = (
        F.col("account_type").contains("Primary")
        & F.col("carrier_login").isNotNull()
        & has_password
    )
    return (
        logins.filter(F.col("account_number").isNotNull())
        .withColumn(
            "usable_entry", F.when(is_usable, F.col("primary_key_for_updating"))
        )
        .groupBy(
            F.btrim("account_number", F.lit(WHITESPACE_CHARS)).alias("account_key")
        )
        .agg(
            F.max("usable_entry").alias("primary_key_for_updating"),
            F.max_by("account_type", "usable_entry").alias("account_type"),
            F.max_by("carrier_login", "usable_entry").alias("username"),
            F.count("usable_entry").alias("usable_logins"),
            F.count("*").alias("login_rows"),
        )
    )


def _select_latest_list(requests: DataFrame, list_name: str) -> DataFrame:
    """Filter `requests` to the rows of the most recently modified list file that matches `list_name`."""
    matching = requests.filter(F.col("file_name").like(glob_to_like_pattern(list_name)))
    list_files = matching.select("file_modified_at", "file_name")
    latest = list_files.orderBy(F.desc("file_modified_at"), F.desc("file_name")).first()
    if latest is None:
        log.warning("There is no list named %s", list_name)
        return matching
    log.info("List chosen: %s", latest.asDict())
    return requests.filter(
        (F.col("file_name") == latest.file_name)
        & (F.col("file_modified_at") == latest.file_modified_at.isoformat())
    )


def current_void_state(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the latest saved void state per tracking number, breaking ties by the last write.

    Falls back to the source's state until outcomes are recorded in the target. Empty if neither has a state.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, "tracking_number", "updated_at")

    paths = resolve_table_paths(spark, "void_state", source_dir, target_dir)
    return merge_on_read(spark, paths, STATE_SCHEMA, "tracking_number", deduplicate)


def with_void_state(
    df: DataFrame, source_dir: str, target_dir: str | None
) -> DataFrame:
    """Add a `state` struct with each tracking number's saved void state, without shuffling the target's state."""
    paths = resolve_table_paths(df.sparkSession, "void_state", source_dir, target_dir)
    return look_up(df, paths, STATE_SCHEMA, "tracking_number", "updated_at", "state")


def primary_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one usable primary login for each account that has any, excluding the password."""
    accounts = _select_login_per_account(
        spark.read.parquet(f"{source_dir}/account_logins.parquet")
    )
    return accounts.filter(F.col("username").isNotNull()).drop("login_rows")


def login_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each billed account has a usable login, along with its invoice line and parcel counts."""
    tracking_number = F.col("tracking_number")
    billed_accounts = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("account_number") != "")
        .groupBy(
            F.right("account_number", F.lit(ACCOUNT_KEY_LENGTH)).alias("account_key")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(
                F.when(tracking_number.startswith(CARRIER_PREFIX), tracking_number)
            ).alias("carrier_numbers"),
        )
    )
    logins = _select_login_per_account(
        spark.read.parquet(f"{source_dir}/account_logins.parquet")
    )
    coverage = (
        F.when(F.col("usable_logins") > 0, "usable")
        .when(F.col("login_rows") > 0, "unusable")
        .otherwise("none")
    )
    return billed_accounts.join(logins, "account_key", "left").select(
        *billed_accounts.columns,
        F.coalesce("login_rows", F.lit(0)).alias("login_rows"),
        coverage.alias("coverage"),
    )


def unmapped_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipments of all lists that nobody can void, because they have no account or it has no usable login."""
    account_key = F.right(
        F.nullif("account_number", F.lit("")), F.lit(ACCOUNT_KEY_LENGTH)
    )
    requests = spark.read.parquet(f"{source_dir}/void_requests.parquet").select(
        "tracking_number",
        "account_number",
        "file_name",
        account_key.alias("account_key"),
    )
    requests, logins = salt_hot_keys(
        requests, primary_logins(spark, source_dir), "account_key"
    )
    reason = F.when(F.col("account_key").isNull(), "no_account").otherwise("no_login")
    return requests.join(logins, ["account_key", "salt"], "left_anti").select(
        "tracking_number",
        "account_number",
        "file_name",
        "account_key",
        reason.alias("reason"),
    )


def void_work_list(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    list_name: str = LIST_FILE_PATTERN,
    list_dir: str | None = None,
    logins_path: str | None = None,
    retry_errors: bool = False,
    ignore_state: bool = False,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build a work list from the latest label-only list, joining each row to its login and skipping completed work.

    Uses the latest list matching `list_name`, read from the CSV files under `list_dir` if given and
    from the requests table otherwise. `logins_path` overrides the source's logins table. Tracking
    numbers whose last attempt failed are skipped unless `retry_errors` is set.

    The full work list, including each skip's reason and prior update time, overwrites the
    `void_work_list` table. To-do rows are exported sorted by login, so each login signs in only once.
    """
    target_dir = target_dir or scratch_dir(spark)
    if list_dir:
        requests = read_newest_list(spark, list_dir, list_name)
    else:
        requests = _select_latest_list(
            spark.read.parquet(f"{source_dir}/void_requests.parquet"), list_name
        )
    account_key = F.right(
        F.nullif("account_number", F.lit("")), F.lit(ACCOUNT_KEY_LENGTH)
    )
    requests = requests.select(
        "tracking_number", "account_number", account_key.alias("account_key")
    )
    logins = (
        _select_login_per_account(
            spark.read.parquet(logins_path or f"{source_dir}/account_logins.parquet")
        )
        .filter(F.col("username").isNotNull())
        .select("account_key", "username")
    )

    state = F.when(F.lit(not ignore_state), F.col("state"))
    status = state["status"]
    skip_reason = (
        F.when(status == "voided", "Voided by an earlier run")
        .when(status == "already_voided", "Found void by an earlier run")
        .when(status == "no_dispute_button", "The carrier offered no way to dispute it")
    )
    if not retry_errors:
        failure_reason = F.concat_ws(
            ": ", F.lit("An earlier attempt failed"), state["error_message"]
        )
        skip_reason = skip_reason.when(status == "error", failure_reason)
    next_action = (
        F.when(F.col("account_key").isNull(), "no_account")
        .when(F.col("username").isNull(), "no_login")
        .when(skip_reason.isNotNull(), "skip")
        .otherwise("todo")
    )
    requests, logins = salt_hot_keys(
        requests, logins, "account_key", salt="account_salt"
    )
    observation = Observation()
    work_list = (
        with_void_state(requests, source_dir, target_dir)
        .join(logins, ["account_key", "account_salt"], "left")
        .select(
            "tracking_number",
            "account_number",
            "account_key",
            "username",
            status.alias("prior_status"),
            next_action.alias("next_action"),
            F.when(F.col("username").isNotNull(), skip_reason).alias("skip_reason"),
            state["updated_at"].alias("prior_updated_at"),
        )
        .observe(
            observation,
            F.count("*").alias("listed"),
            F.count("username").alias("mapped"),
            (F.count("*") - F.count("username")).alias("unmapped"),
            F.count("skip_reason").alias("skipped"),
            (F.count("username") - F.count("skip_reason")).alias("todo"),
        )
    )
    folder = next_write_folder(spark, f"{target_dir}/void_work_list")
    work_list.write.parquet(folder)
    work_list = (
        spark.read.schema(work_list.schema)
        .parquet(folder)
        .drop("skip_reason", "prior_updated_at")
    )

    metrics = observation.get
    if metrics["todo"]:
        # An agency login may have too many rows for one task. The input partition ID splits them across adjacent files.
        todo = (
            work_list.filter(F.col("next_action") == "todo")
            .withColumn("origin", F.spark_partition_id())
            .repartitionByRange("username", "account_key", "tracking_number", "origin")
            .sortWithinPartitions("username", "account_key", "tracking_number")
            .select(
                "username",
                "account_key",
                "account_number",
                "tracking_number",
                "prior_status",
            )
        )
        metrics["export"] = export_path(spark, target_dir, "void_todo", run_time)
        todo.write.options(**CSV_OPTIONS).csv(metrics["export"])
    if metrics["listed"] and not metrics["mapped"]:
        log.warning(
            "There is no usable login"
            if logins.isEmpty()
            else "No line of the list has a usable login"
        )
    log.info("Work list built: %s", metrics)
    return work_list


def void_retry_queue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Summarize pending shipments per login, including retries of errors. Shipments are deduplicated across lists."""
    ensure_checkpoint_dir(spark)
    shipments = (
        spark.read.parquet(f"{source_dir}/void_requests.parquet")
        .filter(F.col("account_number") != "")
        .select(
            "tracking_number",
            F.right("account_number", F.lit(ACCOUNT_KEY_LENGTH)).alias("account_key"),
        )
        .distinct()
        .checkpoint()
    )
    state = current_void_state(spark, source_dir, target_dir)
    shipments, logins = salt_hot_keys(
        shipments, primary_logins(spark, source_dir), "account_key", salt="account_salt"
    )
    shipments, state = salt_hot_keys(
        shipments, state, "tracking_number", salt="number_salt"
    )
    pending = (
        shipments.join(logins, ["account_key", "account_salt"])
        .join(state, ["tracking_number", "number_salt"], "left")
        .filter(F.col("status").isNull() | ~F.col("status").isin(*TERMINAL_STATUSES))
        .select("username", "account_key", "tracking_number", "status")
        .checkpoint()
    )

    counts = pending.groupBy("username").agg(
        F.count("*").alias("shipments"),
        F.count_if(F.col("status") == "error").alias("retries"),
        F.count_distinct("account_key").alias("accounts"),
    )
    # Spark applies the rank filter in each task before the shuffle, so a high-volume login shuffles few rows.
    samples = (
        pending.select("username", "tracking_number")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("username").orderBy("tracking_number")
            ),
        )
        .filter(F.col("place") <= SAMPLE_SIZE)
        .groupBy("username")
        .agg(F.sort_array(F.collect_list("tracking_number")).alias("sample_numbers"))
    )
    return counts.join(samples, "username")


def bulk_void_dry_run(
    spark: SparkSession,
    source_dir: str,
    list_name: str = LIST_FILE_PATTERN,
    list_dir: str | None = None,
) -> DataFrame:
    """Count the latest list's shipments per account with a login, with sample tracking numbers. Modifies no data.

    The list is selected as in `void_work_list`. It is aggregated to one row per account before the join to the logins.
    """
    ensure_checkpoint_dir(spark)
    if list_dir:
        requests = read_newest_list(spark, list_dir, list_name)
    else:
        requests = _select_latest_list(
            spark.read.parquet(f"{source_dir}/void_requests.parquet"), list_name
        )
    account_key = F.right(
        F.nullif("account_number", F.lit("")), F.lit(ACCOUNT_KEY_LENGTH)
    )
    requests = requests.select("tracking_number", account_key.alias("account_key"))

    accounts = (
        requests.groupBy("account_key")
        .agg(F.count("*").alias("shipments"))
        .join(primary_logins(spark, source_dir), "account_key", "left")
        .select(
            "account_key", "shipments", F.col("username").isNotNull().alias("has_login")
        )
        .checkpoint()
    )
    metrics = accounts.agg(
        F.sum("shipments").alias("listed"),
        F.sum(F.when(F.col("has_login"), F.col("shipments"))).alias("mapped"),
        F.count_if("has_login").alias("accounts"),
    )
    log.info("Bulk void rehearsed: %s", metrics.fillna(0).first().asDict())

    # Spark applies the rank filter in each task before the shuffle, so a high-volume account shuffles few rows.
    samples = (
        requests.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("account_key").orderBy("tracking_number")
            ),
        )
        .filter(F.col("place") <= SAMPLE_SIZE)
        .groupBy("account_key")
        .agg(F.sort_array(F.collect_list("tracking_number")).alias("sample_numbers"))
    )
    return (
        accounts.filter(F.col("has_login"))
        .join(samples, "account_key")
        .withColumn("not_shown", F.col("shipments") - F.size("sample_numbers"))
        .drop("has_login")
    )


def _build_bulk_plan(
    listed: DataFrame, logins: DataFrame, history_cells: DataFrame
) -> DataFrame:
    """Flag each listed shipment that has a login as visible in its account's history, or give the reason it isn't."""
    tracking_number = F.col("tracking_number")
    account_key = F.right("account_number", F.lit(ACCOUNT_KEY_LENGTH))
    shipments = listed.filter(F.col("account_number") != "").select(
        tracking_number, "account_number", account_key.alias("account_key"), "file_name"
    )
    history = history_cells.select(
        "account_key",
        F.btrim("cell_text", F.lit(WHITESPACE_CHARS)).alias("tracking_number"),
    ).filter(
        tracking_number.startswith(CARRIER_PREFIX)
        & (F.length(tracking_number) == CARRIER_NUMBER_LENGTH)
    )
    visible = history.distinct().withColumn("is_shown", F.lit(True))
    accounts_with_history = (
        history.select("account_key")
        .distinct()
        .withColumn("shows_numbers", F.lit(True))
    )
    accounts = logins.select("account_key").join(
        accounts_with_history, "account_key", "left"
    )

    salted, accounts = salt_hot_keys(
        shipments, accounts, "account_key", salt="account_salt"
    )
    salted, visible = salt_hot_keys(
        salted, visible, "account_key", "tracking_number", salt="number_salt"
    )
    is_visible = F.col("is_shown").isNotNull()
    message = F.when(F.col("shows_numbers").isNull(), EMPTY_PAGE_MESSAGE).when(
        ~is_visible, NOT_VISIBLE_MESSAGE
    )
    ensure_checkpoint_dir(listed.sparkSession)
    return (
        salted.join(accounts, ["account_key", "account_salt"])
        .join(visible, ["account_key", "tracking_number", "number_salt"], "left")
        .select(
            *shipments.columns, is_visible.alias("is_visible"), message.alias("message")
        )
        .checkpoint()
    )


def bulk_void_plan(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    list_name: str = LIST_FILE_PATTERN,
    list_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export whether each listed shipment is visible in its account's shipping history, as bulk voiding requires.

    The list is selected as in `void_work_list`. Shipments without a usable login are excluded.
    """
    target_dir = target_dir or scratch_dir(spark)
    if list_dir:
        requests = read_newest_list(spark, list_dir, list_name)
    else:
        requests = _select_latest_list(
            spark.read.parquet(f"{source_dir}/void_requests.parquet"), list_name
        )
    history_cells = spark.read.parquet(f"{source_dir}/history_cells.parquet")
    plan = _build_bulk_plan(
        requests, primary_logins(spark, source_dir), history_cells
    ).drop("file_name")

    output_path = export_path(spark, target_dir, "bulk_void_plan", run_time)
    observation = Observation()
    counts = [
        (F.count("*") - F.count("message")).alias("visible"),
        F.count("message").alias("not_visible"),
    ]
    plan.observe(observation, *counts).write.options(**CSV_OPTIONS).csv(output_path)
    log.info(
        "Bulk void planned: %s",
        {"listed": requests.count(), **observation.get, "export": output_path},
    )
    return plan


def bulk_void_outcomes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    list_name: str = LIST_FILE_PATTERN,
    list_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the result of every shipment in a bulk void, and return the voided and failed counts per account.

    Uses the same plan as `bulk_void_plan`, and only considers attempts made for the same list. A shipment
    that isn't visible in its account's history counts as failed regardless of its attempts. Any other
    counts as voided if any attempt succeeded, even if a later one failed. The export contains the message
    of the latest successful attempt, falling back to the latest attempt.
    """
    target_dir = target_dir or scratch_dir(spark)
    if list_dir:
        requests = read_newest_list(spark, list_dir, list_name)
    else:
        requests = _select_latest_list(
            spark.read.parquet(f"{source_dir}/void_requests.parquet"), list_name
        )
    history_cells = spark.read.parquet(f"{source_dir}/history_cells.parquet")
    plan = _build_bulk_plan(requests, primary_logins(spark, source_dir), history_cells)

    list_file = requests.select("file_name").first()
    join_keys = ["account_key", "tracking_number"]
    best_attempts = (
        spark.read.parquet(f"{source_dir}/bulk_void_attempts.parquet")
        .filter(F.col("file_name") == (list_file and list_file.file_name))
        .groupBy(*join_keys)
        .agg(F.max(F.struct("success", "attempted_at", "message")).alias("best_try"))
    )
    plan, best_attempts = salt_hot_keys(plan, best_attempts, *join_keys)
    result = (
        F.when(~F.col("is_visible"), "not_visible")
        .when(F.col("best_try.success"), "voided")
        .when(F.col("best_try").isNotNull(), "try_failed")
        .otherwise("not_tried")
    )
    outcomes = (
        plan.join(best_attempts, [*join_keys, "salt"], "left")
        .select(
            "tracking_number",
            "account_number",
            "account_key",
            (result == "voided").alias("success"),
            F.coalesce("message", "best_try.message").alias("message"),
            result.alias("result"),
        )
        .checkpoint()
    )
    output_path = export_path(spark, target_dir, "bulk_void_results", run_time)
    outcomes.drop("result").write.options(**CSV_OPTIONS).csv(output_path)

    row_count = F.count("*")
    voided_count = F.count_if("success")
    totals = [
        row_count.alias("shipments"),
        voided_count.alias("voided"),
        (row_count - voided_count).alias("failed"),
    ]
    listed_count = F.lit(requests.count())
    voided_pct = F.round(F.try_divide(100 * voided_count, listed_count), 1)
    metrics = (
        outcomes.agg(
            listed_count.alias("listed"), *totals, voided_pct.alias("voided_pct")
        )
        .first()
        .asDict()
    )
    log.info("Bulk void closed: %s", {**metrics, "export": output_path})
    return outcomes.groupBy("account_key").agg(
        *totals,
        *(
            F.count_if(F.col("result") == kind).alias(kind)
            for kind in ("not_visible", "try_failed", "not_tried")
        ),
        F.round(100 * voided_count / row_count, 1).alias("success_rate"),
    )


def record_attempts(attempts: DataFrame, source_dir: str, target_dir: str) -> None:
    """Append the latest outcome per tracking number in `attempts` to the target's void state.

    The append doesn't read the state: `current_void_state` resolves the latest row on read, so recording
    is idempotent and order-independent. Attempts with an inconclusive outcome are dropped. A target
    without a state is first initialized with a copy of the source's, if there is one.
    """
    spark = attempts.sparkSession
    state_dir = f"{target_dir}/void_state"
    if not 0 < len(list_current_folders(spark, state_dir)) < MAX_FOLDERS:
        write_bucketed(
            current_void_state(spark, source_dir, target_dir),
            state_dir,
            "tracking_number",
        )

    dispute_status = F.col("dispute_status")
    error = F.coalesce("error_message", F.lit("Unknown error"))
    login_failed = ~F.col("login_success")
    failed = (
        login_failed | ~F.col("billing_center_success") | (dispute_status == "error")
    )
    status = F.when(failed, "error").when(
        dispute_status.isin("voided", "no_dispute_button"), dispute_status
    )
    message = (
        F.when(login_failed, F.concat(F.lit("Login failed: "), error))
        .when(failed, error)
        .otherwise("")
    )
    outcome = F.struct(
        status.alias("status"),
        F.col("attempted_at").alias("updated_at"),
        "account_number",
        message.alias("error_message"),
    )
    (
        attempts.filter(status.isNotNull())
        .groupBy("tracking_number")
        .agg(F.max_by(outcome, "attempted_at").alias("newest"))
        .select("tracking_number", "newest.*")
        .write.parquet(next_write_folder(spark, state_dir, append=True))
    )


def void_outcome_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the outcomes of the void attempts into the saved state, so that later runs skip finished work.

    The first merge into a target starts from the source's state, or from an empty state if it has none.
    The attempts are also exported as a results CSV. Returns the merged state.
    """
    target_dir = target_dir or scratch_dir(spark)
    attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(
        f"{source_dir}/void_attempts.parquet"
    )
    record_attempts(attempts, source_dir, target_dir)

    output_path = export_path(spark, target_dir, "void_results", run_time)
    observation = Observation()
    results = attempts.distinct().observe(
        observation,
        F.count("*").alias("attempts"),
        F.count(F.when(F.col("login_success"), 1)).alias("logins_ok"),
        F.count(F.when(F.col("billing_center_success"), 1)).alias("billing_reached"),
        F.count(F.when(F.col("error_message") != "", 1)).alias("error_count"),
    )
    results.write.options(**CSV_OPTIONS).csv(output_path)
    log.info("Void outcomes merged: %s", {**observation.get, "export": output_path})
    return current_void_state(spark, source_dir, target_dir)


def void_state_reset(spark: SparkSession, target_dir: str) -> DataFrame:
    """Replace the target's void state with an empty one, so that every listed tracking number is retried."""
    folder = next_write_folder(spark, f"{target_dir}/void_state")
    spark.createDataFrame([], STATE_SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def void_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return success and failure totals for each nightly void run, after deduplicating the attempts."""
    attempt_count = F.count("*")
    reached_count = F.count_if("billing_center_success")
    voided_count = F.count_if("is_voided")
    return (
        spark.read.parquet(f"{source_dir}/void_attempts.parquet")
        .select(
            "tracking_number",
            "attempted_at",
            "run_started_at",
            "login_success",
            "billing_center_success",
            (F.col("error_message") != "").alias("has_error"),
            (F.col("dispute_status") == "voided").alias("is_voided"),
        )
        .distinct()
        .groupBy("run_started_at")
        .agg(
            attempt_count.alias("attempts"),
            F.count_if("login_success").alias("logins_ok"),
            reached_count.alias("billing_reached"),
            F.count_if("has_error").alias("error_count"),
            voided_count.alias("voided"),
            (attempt_count - voided_count).alias("not_voided"),
            F.round(100 * reached_count / attempt_count, 1).alias("billing_rate"),
            F.round(100 * voided_count / attempt_count, 1).alias("void_rate"),
        )
    )


def failing_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the logins that failed to authenticate during void attempts, so that their passwords can be fixed.

    `is_locked_out` is true if the login has had no successful sign-in since its last failure.
    """
    login_failed = ~F.col("login_success")
    attempted_at = F.col("attempted_at")
    return (
        spark.read.parquet(f"{source_dir}/void_attempts.parquet")
        .filter(F.col("username").isNotNull())
        .select("username", "tracking_number", "attempted_at", "login_success")
        .distinct()
        .groupBy("username")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(login_failed).alias("failed_logins"),
            F.count_distinct(F.when(login_failed, F.col("tracking_number"))).alias(
                "numbers_held_up"
            ),
            F.max(F.when(login_failed, attempted_at)).alias("last_failure"),
            F.max(F.when(~login_failed, attempted_at)).alias("last_success"),
        )
        .filter(F.col("failed_logins") > 0)
        .withColumn(
            "is_locked_out",
            F.col("last_success").isNull()
            | (F.col("last_success") <= F.col("last_failure")),
        )
    )


def void_deadline_watch(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = AS_OF,
    days_ahead: int = 7,
) -> DataFrame:
    """Return the open label-only parcels whose void deadline falls within the next `days_ahead` days.

    The deadline is counted from the parcel's earliest transaction date. There is one row per parcel and
    invoice currency, with the sum of all charges and credits regardless of date, whether the parcel
    appears on any void list, and its saved status if an attempt was made.
    """
    ensure_checkpoint_dir(spark)
    start_date = as_of - timedelta(VOIDABLE_DAYS)
    end_date = start_date + timedelta(days_ahead)
    lines = spark.read.parquet(f"{source_dir}/invoice_lines.parquet").filter(
        F.col("tracking_number").startswith(CARRIER_PREFIX)
    )
    candidates = (
        lines.filter(is_date_between("transaction_date", start_date, end_date))
        .select(F.xxhash64("tracking_number").alias("wanted"))
        .distinct()
        .checkpoint()
    )
    if candidates.count() <= MAX_BROADCAST_CANDIDATES:
        # Only parcels with an invoice line in the date range can be due, so filter out the rest before the shuffle.
        lines = lines.join(
            F.broadcast(candidates),
            F.xxhash64("tracking_number") == F.col("wanted"),
            "left_semi",
        )
    expiring = (
        lines.groupBy("tracking_number", "invoice_currency_code")
        .agg(
            F.min(parse_date("transaction_date")).alias("first_billed"),
            F.sum(parse_number("net_amount"))
            .cast("decimal(38,3)")
            .alias("amount_at_stake"),
        )
        .withColumn(
            "first_billed",
            F.min("first_billed").over(Window.partitionBy("tracking_number")),
        )
        .filter(F.col("first_billed").between(start_date, end_date))
        .withColumn("void_by", F.date_add("first_billed", VOIDABLE_DAYS))
    )
    classified = _mark_missing_calls_as_errors(
        expiring, spark.read.parquet(f"{source_dir}/tracking_responses.parquet")
    )
    listed = (
        spark.read.parquet(f"{source_dir}/void_requests.parquet")
        .select("tracking_number")
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    state = current_void_state(spark, source_dir, target_dir)
    return (
        classified.filter(F.col("outcome") == "label_only")
        .join(listed, "tracking_number", "left")
        .join(state, "tracking_number", "left")
        .filter(F.col("status").isNull() | ~F.col("status").isin(*TERMINAL_STATUSES))
        .select(
            "tracking_number",
            "void_by",
            F.datediff("void_by", F.lit(as_of)).alias("days_left"),
            "invoice_currency_code",
            "amount_at_stake",
            F.col("is_listed").isNotNull().alias("is_listed"),
            F.col("status").alias("prior_status"),
        )
    )


def recoverable_spend(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Sum the amount billed for label-only shipments per account and currency, split into voided and open."""
    state = current_void_state(spark, source_dir, target_dir)
    label_only = (
        classify_calls(spark.read.parquet(f"{source_dir}/tracking_responses.parquet"))
        .groupBy("tracking_number")
        .agg(
            F.max_by(F.col("outcome") == "label_only", "request_timestamp").alias(
                "is_label_only"
            )
        )
        .filter(F.col("is_label_only"))
        .join(state, "tracking_number", "left")
        .select(
            "tracking_number", F.col("status").isin(*VOIDED_STATUSES).alias("is_voided")
        )
    )
    lines = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .select(
            "tracking_number", "account_number", "invoice_currency_code", "net_amount"
        )
    )
    lines, label_only = salt_hot_keys(lines, label_only, "tracking_number")
    amount = F.col("amount")
    is_voided = F.col("is_voided")
    return (
        lines.join(label_only, ["tracking_number", "salt"])
        .withColumn("amount", F.coalesce(parse_number("net_amount"), F.lit(0)))
        .groupBy("account_number", "invoice_currency_code")
        .agg(
            F.count_distinct("tracking_number").alias("label_only_numbers"),
            F.sum(amount).cast("decimal(38,3)").alias("billed_amount"),
            F.sum(F.when(is_voided, amount).otherwise(0))
            .cast("decimal(38,3)")
            .alias("voided_amount"),
            F.sum(F.when(is_voided, 0).otherwise(amount))
            .cast("decimal(38,3)")
            .alias("open_amount"),
        )
    )


def void_funnel(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the billed, tracked, label-only, listed and voided parcels by month of first billing.

    Each stage is a subset of the previous one. Every input is first reduced to one row per tracking number,
    so the joins share the same partitioning and cannot be skewed.
    """
    billed = (
        spark.read.parquet(f"{source_dir}/invoice_lines.parquet")
        .filter(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .groupBy("tracking_number")
        .agg(
            F.trunc(F.min(parse_date("transaction_date")), "month").alias("month_start")
        )
    )
    tracked = (
        classify_calls(spark.read.parquet(f"{source_dir}/tracking_responses.parquet"))
        .groupBy("tracking_number")
        .agg(
            F.max_by(F.col("outcome") == "label_only", "request_timestamp").alias(
                "is_label_only"
            )
        )
    )
    listed = (
        spark.read.parquet(f"{source_dir}/void_requests.parquet")
        .select("tracking_number")
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    state = current_void_state(spark, source_dir, target_dir)

    is_listed = F.col("is_label_only") & F.col("is_listed")
    return (
        billed.join(tracked, "tracking_number", "left")
        .join(listed, "tracking_number", "left")
        .join(state, "tracking_number", "left")
        .groupBy("month_start")
        .agg(
            F.count("*").alias("billed"),
            F.count("is_label_only").alias("tracked"),
            F.count_if("is_label_only").alias("label_only"),
            F.count_if(is_listed).alias("listed"),
            F.count_if(is_listed & F.col("status").isin(*VOIDED_STATUSES)).alias(
                "voided"
            ),
        )
    )
