"""Named data quality rules and the reports that evaluate them.

Each table is scanned once regardless of its rule count, reading only the referenced columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cartlake.errors import BadInputError, MissingColumnsError
from cartlake.functions.values import literal
from cartlake.operators.shaping import aggregate_to_rows, union_all


@dataclass(frozen=True)
class Rule:
    """A row-level data quality rule for ``table``.

    A row violates the rule if the SQL predicate ``violated_when`` is true. A null result passes.
    """

    name: str
    table: str
    violated_when: str

    @property
    def violations(self) -> str:
        """The SQL aggregate expression that counts violating rows."""
        return f"count_if({self.violated_when})"


ORDER_ID_PRESENT = Rule("order_id_present", "orders", "order_id IS NULL")
CUSTOMER_ID_PRESENT = Rule("customer_id_present", "customers", "customer_id IS NULL")
ITEM_AMOUNTS_NON_NEGATIVE = Rule(
    "item_amounts_non_negative", "order_items", "price < 0 OR freight_value < 0"
)
HOLIDAY_DATE_PRESENT = Rule("holiday_date_present", "holidays", "holiday_date IS NULL")
SILVER_RULES = (
    ORDER_ID_PRESENT,
    CUSTOMER_ID_PRESENT,
    ITEM_AMOUNTS_NON_NEGATIVE,
    HOLIDAY_DATE_PRESENT,
)

FACT_ID_PRESENT = Rule("fact_id_present", "fact_orders", "order_id IS NULL")
FACT_TOTAL_NON_NEGATIVE = Rule(
    "fact_total_non_negative", "fact_orders", "total_value < 0"
)
DIM_CUSTOMER_ID_PRESENT = Rule(
    "dim_customer_id_present", "dim_customer", "customer_id IS NULL"
)
DIM_DATE_ID_PRESENT = Rule("dim_date_id_present", "dim_date", "date_id IS NULL")
GOLD_RULES = (
    FACT_ID_PRESENT,
    FACT_TOTAL_NON_NEGATIVE,
    DIM_CUSTOMER_ID_PRESENT,
    DIM_DATE_ID_PRESENT,
)


def _group_rules_by_table(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], first_no: int
) -> dict[str, list[tuple[int, Rule]]]:
    rules_by_table = {name: [] for name in tables}
    for rule_no, rule in enumerate(rules, first_no):
        if rule.table not in rules_by_table:
            raise ValueError(
                f"Rule {rule.name} is about an unknown table, {rule.table}"
            )
        rules_by_table[rule.table].append((rule_no, rule))
    return rules_by_table


def check_tables(
    layer: str, tables: Mapping[str, DataFrame], rules: Sequence[Rule] = ()
) -> DataFrame:
    """Check that each table is non-empty, then that no row violates a rule.

    Returns ``check_no``, ``check_name``, ``row_count`` (total or violating rows) and ``passed``.
    """
    rules_by_table = _group_rules_by_table(tables, rules, first_no=len(tables) + 1)
    reports = []
    for table_no, (name, df) in enumerate(tables.items(), 1):
        not_empty_check = (
            f"{table_no}, {literal(f'{layer}.{name}')}, count(*), count(*) > 0"
        )
        rule_checks = [
            f"{rule_no}, {literal(rule.name)}, {rule.violations}, {rule.violations} = 0"
            for rule_no, rule in rules_by_table[name]
        ]
        columns = "check_no, check_name, row_count, passed"
        reports.append(aggregate_to_rows(df, columns, [not_empty_check, *rule_checks]))
    return union_all(reports)


def count_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count the violations of each rule.

    Returns ``rule_no``, ``rule_name``, ``rows_checked``, ``violations`` and ``passed``.
    """
    reports = [
        aggregate_to_rows(
            tables[name],
            "rule_no, rule_name, rows_checked, violations",
            [
                f"{rule_no}, {literal(rule.name)}, count(*), {rule.violations}"
                for rule_no, rule in table_rules
            ],
        )
        for name, table_rules in _group_rules_by_table(
            tables, rules, first_no=1
        ).items()
        if table_rules
    ]
    return union_all(reports).selectExpr("*", "violations = 0 AS passed")


def build_quality_gate_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return the ``count_violations`` report with ``stops_run`` flagging the first failed rule."""
    summary_df = count_violations(tables, rules).selectExpr(
        "collect_list(struct(*)) AS outcomes",
        "min(IF(passed, NULL, rule_no)) AS first_failed",
    )
    return (
        summary_df.select(inline("outcomes"), "first_failed")
        .withColumn("stops_run", expr("rule_no <=> first_failed"))
        .drop("first_failed")
    )


def require_rows(df: DataFrame, source_name: str) -> None:
    """Raise ``BadInputError`` if ``df`` is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise BadInputError(f"There are no rows in {source_name}")


def require_columns(
    df: DataFrame, required_columns: Sequence[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing all of them."""
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(source_name, missing_columns)
