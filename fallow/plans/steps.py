"""Each pipeline step as a standalone query, for inspecting its output on the full tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fallow.functions.times import cutoff, deadline
from fallow.operators import (
    activity,
    attributes,
    contacts,
    keyed,
    lifecycle,
    notices,
    registry,
    state_json,
)
from fallow.plans import candidates
from fallow.plans.notices import new_warnings
from fallow.plans.run import IDS_PER_STATE_FILE, LEDGER_FOLDER, OUTBOX_FOLDER, run_cycle
from fallow.policy import DEFAULT_POLICY, DISPLAY_NAME_KEY, Policy
from fallow.sources.exports import export_keys
from fallow.sources.schemas import LEDGER_SCHEMA, create_empty_df
from fallow.sources.scratch import materialize, resolve_output_folder
from fallow.sources.snapshots import (
    iter_finished_runs,
    load_ledger,
    save_ledger,
    write_outbox,
)
from fallow.sources.tables import Source, Tables, scan_table


def registered_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Read the entities table with its declared schema, as a run does."""
    return scan_table(spark, source, "entities")


def entities_with_revision(spark: SparkSession, source: Source) -> DataFrame:
    """Join each entity to its current revision."""
    tables = Tables(spark, source)
    return registry.current_revisions(tables.entities, tables.revisions)


def first_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entity's lowest-numbered revision, which reflects its state at registration."""
    return keyed.deduplicate_by_key(
        scan_table(spark, source, "revisions"), "entity_id", "revision"
    )


def entities_past_grace(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return entities of any type or state whose grace period has ended."""
    return registry.filter_older_than(
        scan_table(spark, source, "entities"),
        "created_at",
        policy.as_of,
        policy.grace_days,
    )


def last_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest login time for each entity name in the logins table."""
    return activity.last_activity(scan_table(spark, source, "logins"))


def idle_names(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return entity names, registered or not, whose latest login is before the inactivity cutoff."""
    return activity.inactive_since(
        scan_table(spark, source, "logins"), policy.as_of, policy.inactive_days
    )


def used_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Return entities of any type or state that have logins, with their latest login time."""
    tables = Tables(spark, source)
    return activity.attach_activity(
        tables.entities, activity.last_activity(tables.logins)
    )


def aged_but_unseen(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return never-used services as a set difference: those past the grace period minus those with logins."""
    tables = Tables(spark, source)
    aged_df = candidates.aged_entities(spark, tables, policy)
    seen_df = candidates.seen_entities(spark, tables, policy)
    return keyed.except_by_key(aged_df, seen_df)


def flagged_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the union of stale and never-used services, before exemptions are applied."""
    tables = Tables(spark, source)
    last_logins_df = materialize(
        activity.last_activity(activity.logins_in_scope(tables.logins, policy))
    )
    tables = tables.replacing(logins=activity.activity_to_logins(last_logins_df))
    stale_df = candidates.stale_entities(spark, tables, policy)
    return keyed.union_by_key(
        stale_df, candidates.never_used_entities(spark, tables, policy)
    )


def attributes_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attribute rows of each entity's current revision."""
    tables = Tables(spark, source)
    return attributes.current_attributes(tables.entities, tables.attributes)


def deciding_attributes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the attribute rows used for exemptions or contacts, across all revisions."""
    keys = [policy.endpoint_key, policy.marker_key]
    return attributes.select_attributes(
        scan_table(spark, source, "entity_attributes"), keys, "contacts:%"
    )


def blank_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attribute rows whose value is an empty string."""
    return attributes.filter_attribute_value(
        scan_table(spark, source, "entity_attributes"), "blank"
    )


def endpoints_of_marked_entities(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all endpoint rows of entities that have an OAuth marker in any revision."""
    attrs_df = scan_table(spark, source, "entity_attributes")
    markers_df = attributes.filter_attribute_value(
        attributes.select_attributes(attrs_df, [policy.marker_key]), "present"
    )
    return attributes.with_sibling_attribute(
        attributes.select_attributes(attrs_df, [policy.endpoint_key]), markers_df
    )


def revision_profiles(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot display name, endpoint and marker into columns for each revision that has at least one of them."""
    columns = {
        "display_name": DISPLAY_NAME_KEY,
        "endpoint": policy.endpoint_key,
        "marker": policy.marker_key,
    }
    attrs_df = attributes.select_attributes(
        scan_table(spark, source, "entity_attributes"), list(columns.values())
    )
    return attributes.pivot_attributes(attrs_df, ["entity_id", "revision"], columns)


def _get_current_contacts(
    entities_df: DataFrame, tables: Tables, policy: Policy
) -> DataFrame:
    slots_df = contacts.contact_slots(
        attributes.current_attributes(entities_df, tables.attributes),
        policy.contact_slots,
    )
    return slots_df.select("entity_id", "slot", *contacts.CONTACT_FIELDS)


def contacts_of_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all contacts considered for the expiry candidates, including unusable ones."""
    tables = Tables(spark, source)
    candidates_df = candidates.expiry_candidates(spark, tables, policy)
    return _get_current_contacts(
        keyed.restrict_to_keys(tables.entities, candidates_df), tables, policy
    )


def all_usable_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all current contacts eligible for a warning; an entity may have several."""
    tables = Tables(spark, source)
    return contacts.usable_contacts(
        _get_current_contacts(tables.entities, tables, policy), policy.contact_type
    )


def chosen_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select one contact per entity to use for warnings."""
    return contacts.first_contact(all_usable_contacts(spark, source, policy))


def unwarned_contacts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the contacts of candidates that are neither pending nor removable."""
    tables = Tables(spark, source)
    return lifecycle.exclude_already_warned(
        candidates.candidate_contacts(spark, tables, policy), tables.ledger
    )


def notice_inputs(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the template values for this run's notices."""
    return notices.notice_fields(unwarned_contacts(spark, source, policy))


def notice_texts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview the subject and body of this run's notices."""
    rendered_df = notices.render_notices(notice_inputs(spark, source, policy), policy)
    return rendered_df.select("entity_id", "notice_id", "deadline", "subject", "body")


def notice_routes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Preview the sender and recipient of this run's notices."""
    routed_df = notices.route_notices(notice_inputs(spark, source, policy), policy)
    return routed_df.select(
        "entity_id", "email", "to_address", "to_name", "from_address", "from_name"
    )


def first_run_outbox(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the outbox for a run with no prior state, which warns every contactable candidate."""
    _, warnings_df = run_cycle(
        spark, source, create_empty_df(spark, LEDGER_SCHEMA), policy
    )
    run_signature = f"{policy!r} without earlier state"
    return write_outbox(
        warnings_df,
        f"{resolve_output_folder(spark, out_dir)}/{OUTBOX_FOLDER}",
        policy.as_of,
        run_signature,
    )


def opened_entries(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the entries that this run inserts into the ledger."""
    return new_warnings(spark, source, policy).select(*LEDGER_SCHEMA)


def carried_entries(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the pending entries that this run carries forward unchanged."""
    tables = Tables(spark, source)
    contactable_df = candidates.candidate_contacts(spark, tables, policy)
    return lifecycle.carry_pending(tables.ledger, contactable_df, policy).select(
        *LEDGER_SCHEMA
    )


def released_entries(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the pending entries that this run drops, with their previous deadline."""
    tables = Tables(spark, source)
    contactable_df = candidates.candidate_contacts(spark, tables, policy)
    return lifecycle.release_pending(tables.ledger, contactable_df, policy).select(
        "entity_id", "earlier_deadline"
    )


def dry_run(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ledger this run would produce, with the recipient of each new notice. No state is saved."""
    tables = Tables(spark, source)
    ledger_df, warnings_df = run_cycle(spark, tables, tables.ledger, policy)
    return ledger_df.join(
        warnings_df.select("entity_id", "to_address"), "entity_id", "left"
    )


def adopt_ledger(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the source ledger to the state directory as a snapshot dated the day before the run."""
    ledger_dir = f"{resolve_output_folder(spark, out_dir)}/{LEDGER_FOLDER}"
    return save_ledger(
        scan_table(spark, source, "warning_ledger"),
        ledger_dir,
        policy.as_of - timedelta(days=1),
    )


def starting_ledger(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the ledger snapshot a run starts from, first seeding a new state directory from the source ledger."""
    out_dir = resolve_output_folder(spark, out_dir)
    ledger_dir = f"{out_dir}/{LEDGER_FOLDER}"
    if not any(iter_finished_runs(spark, ledger_dir)):
        adopt_ledger(spark, source, policy, out_dir)
    return load_ledger(spark, ledger_dir, policy.as_of)


def ledger_in_state_files(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the ledger from the JSON state files, without saving it or the rejected records."""
    return state_json.ledger_from_json(scan_table(spark, source, "state_files"))


def ledger_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize the source ledger to the JSON documents that a run would write."""
    return state_json.ledger_to_json(
        scan_table(spark, source, "warning_ledger"), IDS_PER_STATE_FILE
    )


def warning_cutoffs(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each past warning with the inactivity and grace period cutoffs as of its send time."""
    return notices.past_warnings(scan_table(spark, source, "sent_notices")).withColumns(
        {
            "idle_cutoff": cutoff("warned_at", policy.inactive_days),
            "age_cutoff": cutoff("warned_at", policy.grace_days),
        }
    )


def warning_deadlines(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each past warning with both the policy deadline and the deadline stated in the email."""
    warnings_df = notices.past_warnings(scan_table(spark, source, "sent_notices"))
    return warnings_df.withColumn(
        "policy_deadline", deadline("warned_at", policy.notice_days)
    )


def removable_id_export(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the removable IDs as text for the deletion tool and return one row per comma-separated line."""
    removable_df = lifecycle.removal_queue(scan_table(spark, source, "warning_ledger"))
    return export_keys(
        removable_df, f"{resolve_output_folder(spark, out_dir)}/removable_ids"
    )
