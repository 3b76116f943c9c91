"""Building a new reconciliation from a flow specification.

A flow is data: which staged rows form each side, how ids are cut, which
labels the stages carry and which side each detail column comes from.  The
example pairs incoming payment messages of the switch log, net of their
reversals, with the processor's internal payment records on the payment id,
which shows whether payments routed through the switch log reached the
processor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators import scope as S
from cuadra.plans.flows import FlowSpec, SideSpec, reconcile
from cuadra.schemas import INTERNAL_PAYMENT_CODES
from cuadra.sources.staged import read_staged_tables

PAYMENTS_TO_PROCESSOR = FlowSpec(
    name="INCOMING PAYMENTS TO PROCESSOR",
    primary=SideSpec("ebra_raw", "switch_log", lambda: S.approved_original() & S.incoming_payments_scope(),
                     "short", "EBRA"),
    reversal=SideSpec("ebrv_raw", "switch_log", lambda: S.approved_reversal() & S.incoming_payments_scope(),
                      "short", "EBRV"),
    counterpart=SideSpec("sctef_raw", "processor", lambda: S.process_code_in(INTERNAL_PAYMENT_CODES),
                         "short", "SCTEF"),
    survivors_label="APPROVED EBRA TOTAL",
    matched_label="SCTEF MATCHED EBRA",
    counterpart_only_label="SCTEF NOT MATCHED EBRA",
    primary_only_label="EBRA NOT MATCHED SCTEF",
    matched_columns={"origin_account": "P", "destination_account": "P", "origin_rut": "P",
                     "destination_rut": "P"},
    counterpart_only_columns={"origin_account": "C", "destination_account": None, "origin_rut": None,
                              "destination_rut": None},
)


def reconcile_custom_flow(spark: SparkSession, source_dir: str, spec: FlowSpec = PAYMENTS_TO_PROCESSOR) -> DataFrame:
    """Control totals of a flow built from a specification (by default the example above)."""
    return reconcile(spec, read_staged_tables(spark, source_dir)).summary
