"""Rebuild the ledger by replaying the scheduler's run calendar under both promotion rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallow.functions import rules
from fallow.operators.activity import attach_activity, period_lists
from fallow.operators.contacts import technical_contacts
from fallow.plans.candidates import warnable_entities
from fallow.policy import DEFAULT_POLICY, PROMOTION_RULES, Policy
from fallow.sources.scratch import materialize, resolve_output_folder
from fallow.sources.storage import publish
from fallow.sources.tables import Source, Tables

# A status period spans consecutive runs with the same transition for an entity, and therefore the same ledger entry.
_STATUS_PERIODS_TYPE = (
    "array<struct<first_run:int,transition:string,status:string,deadline:date>>"
)


def _build_status_periods(policy: Policy) -> Column:
    """Build an entity's status period array over ``run_times`` from an empty ledger. Run numbers are 1-based."""

    def evaluate_run(run_at: Column, place: Column) -> Column:
        is_flagged = rules.reason_from_periods(run_at, policy).isNotNull()
        return F.struct(
            (place + 1).alias("number"),
            run_at.alias("run_at"),
            is_flagged.alias("flagged"),
        )

    def apply_run(periods: Column, run: Column) -> Column:
        last_period = F.element_at(periods, -1)
        run_at = run["run_at"]
        status = last_period["status"]
        deadline = last_period["deadline"]
        rule_transitions = (
            F.when(
                F.col("rule_set") == rule,
                rules.transition(status, deadline, run["flagged"], run_at, rule),
            )
            for rule in PROMOTION_RULES
        )

        def build_period(transition: Column) -> Column:
            new_deadline = rules.deadline_after(
                transition, deadline, run_at, policy.notice_days
            )
            return F.struct(
                run["number"], transition, rules.status_after(transition), new_deadline
            )

        changes = F.filter(
            F.array(F.coalesce(*rule_transitions)),
            lambda x: ~x.eqNullSafe(last_period["transition"]),
        )
        return F.concat(
            periods, F.transform(changes, build_period).cast(_STATUS_PERIODS_TYPE)
        )

    initial_periods = F.expr("array(struct(1, NULL, NULL, NULL))").cast(
        _STATUS_PERIODS_TYPE
    )
    return F.aggregate(
        F.transform("run_times", evaluate_run), initial_periods, apply_run
    )


def _expand_period_to_runs(spell: Column, place: Column) -> Column:
    """Expand the status period ``spell``, at zero-based index ``place``, into one struct per run."""
    end_run = F.coalesce(
        F.get("spells", place + 1)["first_run"], F.size("run_times") + 1
    )
    run_times = F.slice("run_times", spell["first_run"], end_run - spell["first_run"])
    return F.transform(run_times, lambda run_at: spell.withField("run_at", run_at))


def replay_history(services: DataFrame, run_times: Column, policy: Policy) -> DataFrame:
    """Return transitions per service and rule set over the ascending ``run_times``, starting from an empty ledger.

    ``services`` contains ``created_at`` and usage ``periods`` for services eligible for a warning. Transitions depend
    on no other service data, so runs are aggregated within each service's row, avoiding a shuffle per run.
    """
    return (
        services.withColumn("run_times", run_times)
        .withColumn("rule_set", F.explode(F.lit(list(PROMOTION_RULES))))
        .withColumn("spells", _build_status_periods(policy))
        .select(
            "rule_set",
            "entity_id",
            F.inline(F.flatten(F.transform("spells", _expand_period_to_runs))),
        )
        .filter(F.col("transition").isNotNull())
        .select("rule_set", "entity_id", "run_at", "transition", "status", "deadline")
    )


def ledger_replay(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay every run of ``run_calendar`` under both promotion rules, and count each run's transitions.

    Each run uses the current registry and the logins before its run time. Per-entity transitions and
    the final ledgers are written to ``out_dir``.
    """
    tables = Tables(spark, source)
    out_dir = resolve_output_folder(spark, out_dir)
    run_times = (
        tables["run_calendar"].agg(F.sort_array(F.collect_set("run_at"))).scalar()
    )

    contacts = technical_contacts(tables.entities, tables.attributes, policy)
    contactable = warnable_entities(spark, tables, policy).join(
        contacts, "entity_id", "left_semi"
    )
    services = attach_activity(
        contactable, period_lists(tables.logins, policy.inactive_days), "left"
    )
    services = materialize(services.select("entity_id", "created_at", "periods"))
    history = publish(
        replay_history(services, run_times, policy),
        out_dir,
        "replay_transitions",
        ["rule_set"],
    )
    final_ledger = history.filter(
        (F.col("run_at") == F.array_max(run_times)) & F.col("status").isNotNull()
    )
    publish(
        final_ledger.select("rule_set", "entity_id", "status", "deadline"),
        out_dir,
        "replay_ledger",
        ["rule_set"],
    )

    all_runs = tables["run_calendar"].withColumn(
        "rule_set", F.explode(F.lit(list(PROMOTION_RULES)))
    )
    transitions = (rules.OPENED, rules.CARRIED, rules.RELEASED, rules.PROMOTED)
    return (
        history.unionByName(all_runs, allowMissingColumns=True)
        .groupBy("rule_set", "run_at")
        .agg(
            *(
                F.count_if(F.col("transition") == transition).alias(transition)
                for transition in transitions
            ),
            *(
                F.count_if(F.col("status") == name).alias(f"{name}_after")
                for name in (rules.PENDING, rules.REMOVABLE)
            ),
        )
    )
