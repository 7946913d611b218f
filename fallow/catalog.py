"""Catalog of the jobs and reports available from the CLI, grouped by topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fallow.models import dormancy_risk, duplicates, notice_response, rhythms
from fallow.plans import (
    audit,
    candidates,
    collation,
    contacts,
    estimates,
    extract,
    ledger,
    login_log,
    names,
    networks,
    notices,
    outcomes,
    registry,
    replay,
    scenarios,
    silences,
    state,
    steps,
    usage,
)
from fallow.streaming.activity import (
    stream_expiry_candidates,
    stream_last_activity,
    stream_warned_logins,
)
from fallow.streaming.responses import stream_notice_responses
from fallow.streaming.usage import stream_daily_usage, stream_usage_periods

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "Candidates": (
        candidates.expiry_candidates,
        candidates.candidate_contacts,
        candidates.stale_entities,
        candidates.seen_entities,
        candidates.aged_entities,
        candidates.never_used_entities,
        candidates.exempt_entities,
    ),
    "Explaining a run": (
        steps.dry_run,
        audit.entity_verdicts,
        audit.stage_counts,
        audit.stage_audit,
        audit.exemption_review,
        audit.dormancy_rollup,
    ),
    "Other settings and times": (
        scenarios.policy_candidates,
        scenarios.threshold_sweep,
        scenarios.candidates_at_past_time,
        scenarios.upcoming_expiries,
        scenarios.dormant_identity_providers,
        collation.case_sensitive_verdicts,
        replay.ledger_replay,
    ),
    "Notices": (
        steps.notice_texts,
        notices.desk_notices,
        notices.contact_notices,
        notices.contact_digest,
        notices.outbox_merge,
        outcomes.notice_outcomes,
        outcomes.mistaken_notices,
    ),
    "State and removal": (
        extract.database_extract,
        steps.adopt_ledger,
        state.state_import,
        state.state_file_rejects,
        state.state_export,
        state.candidate_id_export,
        steps.removable_id_export,
        ledger.ledger_audit,
        ledger.removal_queue,
        outcomes.removal_impact,
        ledger.registry_purge,
    ),
    "Registry and contacts": (
        registry.current_profiles,
        registry.registry_integrity,
        registry.attribute_conflicts,
        registry.attribute_changes,
        contacts.contact_slots,
        contacts.contact_directory,
        contacts.unreachable_candidates,
        networks.fallback_contacts,
        networks.owner_groups,
        networks.service_lineages,
    ),
    "The login log": (
        login_log.login_log_compaction,
        login_log.login_log_health,
        names.unregistered_login_names,
        names.misspelled_name_activity,
        names.other_uri_activity,
    ),
    "Usage": (
        usage.dormancy_trend,
        usage.registration_cohorts,
        usage.time_to_first_login,
        usage.busiest_test_services,
        usage.usage_trend_fit,
        usage.logins_by_revision,
        silences.idle_gaps,
        silences.keep_alive_services,
        silences.return_survival_curve,
        silences.approx_login_gap_quantiles,
        estimates.approx_service_users,
        estimates.approx_rolling_users,
        estimates.approx_unused_screen,
    ),
    "Models": (
        dormancy_risk.dormancy_risk_model,
        notice_response.notice_response_model,
        rhythms.usage_rhythm_clusters,
        duplicates.duplicate_service_matching,
    ),
    "Backfilling the streams": (
        stream_last_activity,
        stream_expiry_candidates,
        stream_warned_logins,
        stream_daily_usage,
        stream_usage_periods,
        stream_notice_responses,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
