"""The fifteen features that measure how far an event deviates from its account's baseline."""

import json
from collections import defaultdict
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from logwarden.functions.dates import epoch_micros
from logwarden.functions.numeric import flag, round_half_even
from logwarden.functions.sql import (
    with_columns,
    case_when,
    identifier,
    literal,
    literals,
    alias_expressions,
    add_codegen_barrier,
)
from logwarden.operators.baselines import (
    PROFILE_CONTEXT,
    ROLE_BASELINE_COLUMNS,
    SCORING_BASELINE_COLUMNS,
)
from logwarden.operators.skew import KeyFilter, Lookup, fits_broadcast, key_hash
from logwarden.operators.standardise import compact_events, restore_events
from logwarden.session import hot_group_rows
from logwarden.sources.store import materialise

DEVIATIONS = (
    "offhours_deviation",
    "export_deviation",
    "failure_deviation",
    "sensitivity_above_base",
)

# Features derived from the event alone, independent of account history.
EVENT_FEATURES = (
    "sensitivity_score",
    "time_risk_score",
    "action_risk_score",
    "is_offhours",
    "is_export",
    "is_failure",
)

# Model inputs, in feature vector order.
FEATURES = (
    *EVENT_FEATURES,
    *DEVIATIONS,
    "is_first_time_resource",
    "cross_dept_access",
    "priv_mismatch",
    "admin_op_by_nonadmin",
    "stale_account_active",
)

# Context columns reported with the features: event and account details, and the baseline used.
FEATURE_CONTEXT = (
    "timestamp",
    "user_id",
    "resource",
    "department",
    "privilege_level",
    "total_events",
    "pct_offhours",
    "pct_export",
    "pct_failure",
    "mean_sensitivity",
)

MIN_HISTORY_EVENTS = 5
MAX_INLINED_PAIRS = 1_000
FIRST_ACCESSES_PER_SALT = 128
MAX_SALTED_ACCOUNTS = 10_000
EVENTS_PER_TASK = 500_000

# Maps each baseline metric to the event column it averages.
BASELINE_SOURCE_COLUMNS = {
    "pct_offhours": "is_offhours",
    "pct_export": "is_export",
    "pct_failure": "is_failure",
    "mean_sensitivity": "sensitivity_score",
}

# Fallback used when neither the account nor its role has a baseline.
DEFAULT_BASELINE = {
    "pct_offhours": 0.25,
    "pct_export": 0.15,
    "pct_failure": 0.05,
    "mean_sensitivity": 2.0,
}

SENSITIVE = "sensitivity_score >= 3"
INSUFFICIENT_HISTORY = f"coalesce(total_events, 0) < {MIN_HISTORY_EVENTS}"

# Wrapping the account and resource in a struct makes the join key null-safe.
ACCESS_PAIR = "struct(user_id, resource)"

_MAX_TIME_SENTINEL = 5 * 10**18

# Ordered from columns shared by an account's events to columns unique to each event.
_SHARED_FIRST = (
    *("_part", "user_id", "username", "source_ip"),
    *("resource", "_labels", "_own", "timestamp", "event_id"),
)

# Within an account, these columns fully determine features and risk. Each is a single digit.
_EVENT_CODE_COLUMNS = (*EVENT_FEATURES, "_is_admin_operation", "_apart")
_TYPE_CODE_COLUMNS = (
    "is_first_time_resource",
    "cross_dept_access",
    *_EVENT_CODE_COLUMNS,
)


class ExpectedSystems:
    """Flags access to resources that the account's department is not expected to use.

    The department-to-resource mapping is normally a short, manually maintained list, which is
    inlined in the plan as a literal. Larger mappings are joined instead.
    """

    def __init__(self, dept_resources: DataFrame):
        self._pairs = dept_resources.select("department", "resource").dropna()
        self._listed = self._pairs.take(MAX_INLINED_PAIRS + 1)

    def flag_cross_department(self, rows: DataFrame) -> DataFrame:
        """Add ``cross_dept_access``. Departments with no expected resources are never flagged."""
        if len(self._listed) > MAX_INLINED_PAIRS:
            return self._flag_by_join(rows)
        resources_by_dept = defaultdict(list)
        for department, resource in self._listed:
            resources_by_dept[department].append(resource)
        expected = f"from_json({literal(json.dumps(resources_by_dept))}, 'map<string, array<string>>')[department]"
        is_cross_dept = f"{expected} IS NOT NULL AND array_contains({expected}, resource) IS NOT TRUE"
        return with_columns(rows, cross_dept_access=flag(is_cross_dept))

    def blank_unlisted(self, rows: DataFrame) -> DataFrame:
        """Null out any ``resource`` that no department expects, if the mapping is inlined.

        This does not affect the event's cross-department flag.
        """
        if len(self._listed) > MAX_INLINED_PAIRS:
            return rows
        expected = literals(
            sorted({resource for _, resource in self._listed}) or [None]
        )
        return with_columns(
            rows, resource=f"if(resource IN ({expected}), resource, NULL)"
        )

    def _flag_by_join(self, rows: DataFrame) -> DataFrame:
        for marker, keys in (
            ("_listed", ["department"]),
            ("_expected", self._pairs.columns),
        ):
            lookup_df = with_columns(
                self._pairs.select(*keys).distinct(), **{marker: "true"}
            )
            rows = Lookup(lookup_df, keys).attach(rows)
        flagged = with_columns(
            rows, cross_dept_access=flag("_listed AND _expected IS NULL")
        )
        return flagged.drop("_listed", "_expected")


class FirstAccesses:
    """A log's materialised ``first_accesses``, as ``pairs`` and as short per-account ID lists.

    Accounts with many events or resources are salted by ``event_id`` to bound task and list sizes.
    Events with a null account are salted too. The salt is stored in ``_part``.
    """

    def __init__(self, log: DataFrame, **totals: str):
        self.pairs = materialise(first_accesses(log, **totals))
        self._parts = _salt_count_sql(self.pairs)
        grouped = self.with_part(self.pairs).groupBy("user_id", "_part")
        self._lists = materialise(
            grouped.agg(*alias_expressions(_first_ids="collect_list(event_id)"))
        )
        self.events = self.pairs.selectExpr("coalesce(sum(load), 0)").collect()[0][0]
        self._needed: KeyFilter | None = None

    def narrowed_to(self, events: DataFrame) -> "FirstAccesses":
        """Return a copy for joining a few events of a large log without shuffling other accounts."""
        filtered = copy(self)
        if self.events > EVENTS_PER_TASK:
            filtered._needed = KeyFilter(events, ["user_id"])
        return filtered

    def join(self, events: DataFrame, accounts: DataFrame) -> DataFrame:
        """Enrich events from the log with account columns and ``is_first_time_resource``.

        The plan is the same for any input size: events are shuffled once, in compact form. The
        output is clustered by account, so the account columns compress well when stored.
        """
        account_columns = [name for name in accounts.columns if name != "user_id"]
        output_columns = dict.fromkeys(
            [*events.columns, *account_columns, "is_first_time_resource"]
        )
        compacted = compact_events(add_codegen_barrier(events).drop(*account_columns))
        restored = restore_events(add_codegen_barrier(self.mark(compacted, accounts)))
        return add_codegen_barrier(
            restored.selectExpr(*map(identifier, output_columns))
        )

    def mark(
        self, events: DataFrame, accounts: DataFrame, method: str = "merge"
    ) -> DataFrame:
        """Like ``join``, but for already compacted events. The output retains ``_part``."""
        salted = _reorder_for_compression(self.with_part(events))
        spark = events.sparkSession
        num_tasks = self.events // EVENTS_PER_TASK
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # AQE would coalesce partitions by compressed size, which can make the sorts spill.
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
            salted = salted.repartition(
                max(num_tasks, shuffle_partitions), *salted_join_keys()
            )

        for lookup_df in (self.for_each_part(accounts), self._lists):
            filtered = self._needed.apply(lookup_df) if self._needed else lookup_df
            salted = join_by_account_salt(salted, filtered, method=method)
        flagged = with_columns(
            salted, is_first_time_resource=flag("array_contains(_first_ids, event_id)")
        )
        return flagged.drop("_first_ids")

    def for_each_part(self, accounts: DataFrame) -> DataFrame:
        """Replicate each account row once per salt value (``_part``)."""
        return with_columns(accounts, _part=f"explode(sequence(0L, {self._parts} - 1))")

    def with_part(self, events: DataFrame) -> DataFrame:
        """Add the salt column ``_part``. ``join`` preserves it for use in ``join_by_account_salt``."""
        # Null accounts get negative salts to distinguish them from an account named ''.
        salt = f"pmod(xxhash64(event_id), {self._parts}) ^ if(user_id IS NULL, -1, 0)"
        return with_columns(events, _part=salt)


def _reorder_for_compression(events: DataFrame) -> DataFrame:
    """Place columns whose values repeat together side by side to improve shuffle compression."""
    positions = {name: index for index, name in enumerate(_SHARED_FIRST)}
    ordered_columns = sorted(events.columns, key=lambda name: positions.get(name, -1))
    return events.selectExpr(*map(identifier, ordered_columns))


def _salt_count_sql(pairs: DataFrame) -> str:
    """Build SQL for an account's number of salt buckets, always a power of two.

    Only the ``MAX_SALTED_ACCOUNTS`` largest are salted; any other holds a tiny fraction of the log.
    """
    account_hash = key_hash(["user_id"])
    max_rows = max(hot_group_rows(pairs.sparkSession), 1)
    required_salts = (
        f"ceil(greatest(sum(load) / {max_rows}, count(*) / {FIRST_ACCESSES_PER_SALT}))"
    )
    accounts = pairs.groupBy(*alias_expressions(key=account_hash)).agg(
        *alias_expressions(parts=required_salts)
    )
    keys_by_salt_count = defaultdict(list)
    for key, salt_count in (
        accounts.filter("parts > 1").orderBy(desc("parts")).take(MAX_SALTED_ACCOUNTS)
    ):
        keys_by_salt_count[1 << (salt_count - 1).bit_length()].append(key)
    cases = (
        (f"{account_hash} IN ({literals(keys)})", str(n))
        for n, keys in keys_by_salt_count.items()
    )
    return case_when(cases, "1")


def salted_join_keys(user_id: str = "user_id", part: str = "_part") -> list[Column]:
    """Return non-null join keys. The leading hash lets the sort use numeric comparisons."""
    return [
        expr(key) for key in (f"xxhash64({user_id})", f"coalesce({user_id}, '')", part)
    ]


def join_by_account_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    condition: str = "true",
    method: str = "merge",
) -> DataFrame:
    """Left-join on account and salt. Rows already joined on these keys are not reshuffled."""
    lookup_df = lookup_df.withColumnsRenamed(
        {"user_id": "_user_id", "_part": "_their_part"}
    )
    key_pairs = zip(salted_join_keys(), salted_join_keys("_user_id", "_their_part"))
    join_conditions = [*(left == right for left, right in key_pairs), expr(condition)]
    return rows.join(lookup_df.hint(method), join_conditions, "left").drop(
        "_user_id", "_their_part"
    )


class BaselineLookup:
    """Resolves each account's effective baseline from stored account and role baselines.

    Accounts with insufficient history fall back to the baseline for their privilege level. ``by``
    lists additional join keys when there are several sets of baselines.
    """

    def __init__(
        self, accounts: DataFrame, role_baselines: DataFrame, by: Sequence[str] = ()
    ):
        join_keys, key_counts = [*by, "user_id"], None
        if "log_rows" in accounts.columns:
            key_counts = accounts.select(
                *join_keys, *alias_expressions(load="log_rows")
            )
        accounts = accounts.drop("resource_set", "log_rows")
        can_broadcast = fits_broadcast(accounts)
        # Roles never outnumber accounts, so check their size only if accounts cannot be broadcast.
        role_lookup = Lookup(
            role_baselines.drop("users"),
            [*by, "privilege_level"],
            can_broadcast or None,
        )
        baseline_exprs = {
            name: f"if({INSUFFICIENT_HISTORY}, {role_col}, {name})"
            for name, role_col in ROLE_BASELINE_COLUMNS.items()
        }
        self._table = with_columns(role_lookup.attach(accounts), **baseline_exprs)
        self._accounts = Lookup(self._table, join_keys, can_broadcast, key_counts)

    def compare(self, events: DataFrame) -> DataFrame:
        """Add the account's columns and the four deviations."""
        return with_deviations(self._accounts.attach(add_codegen_barrier(events)))

    def compare_logged(
        self, events: DataFrame, first_access_index: FirstAccesses
    ) -> DataFrame:
        """Like ``compare``, but for events from the log. Also sets ``is_first_time_resource``."""
        return with_deviations(first_access_index.join(events, self._table))

    def compare_kinds(
        self,
        log: DataFrame,
        first_access_index: FirstAccesses,
        systems: ExpectedSystems,
        split_condition: str = "false",
    ) -> DataFrame:
        """Like ``compare_logged``, but return one row per account, salt and event type.

        ``load`` holds the event count. Each event is shuffled as its keys plus one packed integer
        and is counted without sorting. A task holds only the accounts and first accesses for its
        own bounded partition of events. Events matching ``split_condition`` are counted in separate
        rows, flagged with ``_apart``.
        """
        events = with_columns(
            add_codegen_barrier(log),
            _is_admin_operation=flag("action = 'admin_operation'"),
        )
        events = systems.blank_unlisted(
            with_columns(events, _apart=flag(split_condition))
        )
        events = events.select(
            "event_id",
            "user_id",
            "resource",
            *alias_expressions(_own=pack_digits(_EVENT_CODE_COLUMNS)),
        )
        flagged = first_access_index.mark(
            events, self._table.select("user_id", "department"), "shuffle_hash"
        )
        type_code = alias_expressions(
            _kind=pack_digits(("is_first_time_resource", "cross_dept_access", "_own"))
        )
        grouped = systems.flag_cross_department(flagged).groupBy(
            *salted_join_keys(), "user_id", *type_code
        )
        type_counts = grouped.agg(*alias_expressions(load="count(*)")).select(
            "user_id", "_part", "_kind", "load"
        )

        joined = join_by_account_salt(
            type_counts, first_access_index.for_each_part(self._table)
        )
        unpack_exprs = {
            name: f"int(_kind DIV {10**n} % 10)"
            for n, name in enumerate(_TYPE_CODE_COLUMNS)
        }
        action = "if(_is_admin_operation = 1, 'admin_operation', NULL)"
        return with_deviations(
            with_columns(with_columns(joined, **unpack_exprs), action=action)
        )

    def join_each(self, event_types: DataFrame, condition: str) -> DataFrame:
        """Join each row to every baseline for its account that satisfies ``condition``.

        The shuffle happens before the join fans out. Each account must have a bounded row count.
        """
        return event_types.join(self._table.hint("merge"), "user_id").filter(condition)


def with_features(
    events: DataFrame, baselines: BaselineLookup, systems: ExpectedSystems
) -> DataFrame:
    """Add the remaining features to standardised events that have ``is_first_time_resource``."""
    return _with_flags(systems.flag_cross_department(baselines.compare(events)))


def build_log_features(
    events: DataFrame,
    first_access_index: FirstAccesses,
    baselines: BaselineLookup,
    systems: ExpectedSystems,
) -> DataFrame:
    """Compute features for some or all events of a log, given the log's first accesses."""
    return _with_flags(
        systems.flag_cross_department(
            baselines.compare_logged(events, first_access_index)
        )
    )


def count_account_vectors(
    log: DataFrame,
    first_access_index: FirstAccesses,
    baselines: BaselineLookup,
    systems: ExpectedSystems,
) -> DataFrame:
    """Count events (``load``) per account, salt and distinct ``build_log_features`` vector."""
    features = _with_flags(baselines.compare_kinds(log, first_access_index, systems))
    return features.select("user_id", "_part", *FEATURES, "load")


def count_account_event_types(
    log: DataFrame,
    first_access_index: FirstAccesses,
    baselines: BaselineLookup,
    systems: ExpectedSystems,
) -> DataFrame:
    """Like ``count_account_vectors``, plus account columns and the labels used by the risk rules.

    Any other ``action`` or ``time_classification`` is null.
    """
    type_counts = baselines.compare_kinds(
        log, first_access_index, systems, "time_classification = 'business_hours'"
    )
    labelled = with_columns(
        type_counts,
        action="if(is_export = 1, 'export_data', action)",
        time_classification="if(_apart = 1, 'business_hours', NULL)",
    )
    return _with_flags(labelled)


def pack_digits(columns: Sequence[str]) -> str:
    """Build SQL that packs the columns as an integer's decimal digits, least significant first."""
    return " + ".join(
        f"{name} * {10**position}L" for position, name in enumerate(columns)
    )


def _with_flags(events: DataFrame) -> DataFrame:
    features = with_columns(
        events,
        priv_mismatch=flag(privilege_mismatch("privilege_level")),
        admin_op_by_nonadmin=flag(admin_operation_by_nonadmin("privilege_level")),
        stale_account_active=flag("stale_account = 1"),
    )
    return add_codegen_barrier(features)


class KnownAccesses:
    """Lookup of stored historical ``accessed_resources``, used to detect first-time access."""

    def __init__(self, accesses: DataFrame):
        known_pairs = with_columns(accesses, _known="true")
        self._accesses = Lookup(known_pairs, ["user_id", "resource"])

    def mark_new(self, events: DataFrame, eligible: str = "true") -> DataFrame:
        """Set ``is_first_time_resource`` on ``eligible`` events with an unseen (user_id, resource)."""
        is_new = flag(f"_known IS NULL AND {eligible}")
        return with_columns(
            self._accesses.attach(events), is_first_time_resource=is_new
        ).drop("_known")


def accessed_resources(log: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, resource) pairs in a log."""
    return log.select("user_id", "resource").dropna().distinct()


def all_accounts(user_baselines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Full-outer-join baselines and profiles, so new accounts can use their role's baseline."""
    baselines = user_baselines.select(*SCORING_BASELINE_COLUMNS).drop(
        "log_rows", *PROFILE_CONTEXT
    )
    return baselines.join(
        profiles.select("user_id", *PROFILE_CONTEXT), "user_id", "full"
    )


def first_accesses(log: DataFrame, **totals: str) -> DataFrame:
    """Return the event count (``load``) and earliest ``event_id`` per account and resource.

    Events are ordered by timestamp, nulls last, then by ID. Both are packed into one decimal so the
    minimum is a hash aggregation with a map-side combine; a window or the minimum of a struct
    would sort the whole log. ``totals`` are extra SQL aggregates computed in the same pass.
    """
    micros = f"cast(coalesce({epoch_micros('timestamp')}, {_MAX_TIME_SENTINEL}) AS decimal(19, 0))"
    sort_key = f"{micros} * {2**64} + event_id"
    earliest = log.groupBy("user_id", "resource").agg(
        *alias_expressions(packed=f"min({sort_key})", load="count(*)", **totals)
    )
    event_id = f"bigint(pmod(packed + {2**63}, {2**64}) - {2**63})"
    return with_columns(earliest, event_id=event_id).drop("packed")


def with_earliest_flag(
    events: DataFrame, tie_breakers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_earliest``, true for the first stored event per account, resource and ``by`` key."""
    sort_key = f"struct(timestamp IS NULL, timestamp, {', '.join(tie_breakers)})"
    keyed = with_columns(events, _pair=f"struct({', '.join([*by, ACCESS_PAIR])})")
    earliest = keyed.groupBy("_pair").agg(
        *alias_expressions(_earliest=f"min({sort_key})")
    )
    joined = Lookup(earliest, ["_pair"]).attach(keyed)
    return with_columns(joined, is_earliest=f"{sort_key} = _earliest").drop(
        "_pair", "_earliest"
    )


def with_deviations(events: DataFrame) -> DataFrame:
    """Add the four deviation features to events that already have baseline columns."""
    baseline = {
        name: f"coalesce({name}, {literal(value)})"
        for name, value in DEFAULT_BASELINE.items()
    }
    deviations = (
        f"is_offhours * (1 - {baseline['pct_offhours']})",
        f"is_export * (1 - {baseline['pct_export']})",
        f"is_failure * (1 - {baseline['pct_failure']})",
        f"greatest(sensitivity_score - {baseline['mean_sensitivity']}, 0D)",
    )
    return with_columns(
        events,
        **{name: round_half_even(sql, 4) for name, sql in zip(DEVIATIONS, deviations)},
    )


def privilege_mismatch(level: str) -> str:
    """Build a SQL predicate for a standard user accessing sensitive data."""
    return f"({level} = 'user' AND {SENSITIVE})"


def admin_operation_by_nonadmin(level: str) -> str:
    """Build a SQL predicate for an admin operation with an unauthorised or null privilege level."""
    return f"(action = 'admin_operation' AND ({level} IN ('admin', 'power-user')) IS NOT TRUE)"
