"""Scope predicates that route staged rows to the four reconciliation flows.

All comparisons are exact and case-sensitive on the raw text; a NULL operand
makes a predicate NULL, so a filter drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cuadra.functions import extract_bin, is_payment_bin
from cuadra.schemas import (
    APPROVED,
    INCOMING_EFT_CODES,
    INTERNAL_PAYMENT_CODES,
    ORIGINAL_MESSAGE,
    OUTGOING_EFT_CODES,
    OWN_BANK,
    PAYMENT_REFERENCE,
    REVERSAL_MESSAGE,
    TRANSFER_REFERENCE,
)

INCOMING_EFT = "INCOMING EFT"
INCOMING_PAYMENTS = "INCOMING PAYMENTS"
INTERNAL_PAYMENTS = "INTERNAL PAYMENTS"
OUTGOING_EFT = "OUTGOING EFT"
FLOW_NAMES = (INCOMING_EFT, INCOMING_PAYMENTS, INTERNAL_PAYMENTS, OUTGOING_EFT)


def approved(message_type: str) -> Column:
    """Approved message of the given type (originals '0210', reversals '0430')."""
    return (F.col("message_type") == message_type) & (F.col("response_code") == APPROVED)


def approved_original() -> Column:
    return approved(ORIGINAL_MESSAGE)


def approved_reversal() -> Column:
    return approved(REVERSAL_MESSAGE)


def incoming() -> Column:
    """Destination bank is this bank."""
    return F.col("destination_bank") == OWN_BANK


def outgoing() -> Column:
    """Destination bank is another bank (NULL bank drops the row)."""
    return F.col("destination_bank") != OWN_BANK


def reference_is(value: str) -> Column:
    return F.col("reference") == value


def payment_bin() -> Column:
    """BIN of the raw destination account is a payment BIN."""
    return is_payment_bin(extract_bin("destination_account"))


def not_payment_bin() -> Column:
    """BIN is not a payment BIN; a NULL account makes this NULL, dropping the row."""
    return ~payment_bin()


def process_code_in(codes) -> Column:
    return F.col("proc_code").isin(*codes)


# Switch-log scopes of each flow, without the approval test.
def incoming_eft_scope() -> Column:
    return incoming() & reference_is(TRANSFER_REFERENCE) & not_payment_bin()


def incoming_payments_scope() -> Column:
    return incoming() & reference_is(PAYMENT_REFERENCE) & payment_bin()


def outgoing_original_scope() -> Column:
    return outgoing()


def outgoing_reversal_scope() -> Column:
    return outgoing() & not_payment_bin()


def _true(c: Column) -> Column:
    """NULL-safe truth of a predicate."""
    return F.coalesce(c, F.lit(False))


def switch_log_flow(side: str) -> Column:
    """Flow whose scope an EBRA or EBRV row falls in, or NULL (no sender exclusion)."""
    ok = _true(approved(ORIGINAL_MESSAGE if side == "EBRA" else REVERSAL_MESSAGE))
    out_scope = outgoing_original_scope() if side == "EBRA" else outgoing_reversal_scope()
    return (
        F.when(ok & _true(incoming_eft_scope()), F.lit(INCOMING_EFT))
        .when(ok & _true(incoming_payments_scope()), F.lit(INCOMING_PAYMENTS))
        .when(ok & _true(out_scope), F.lit(OUTGOING_EFT))
    )


def processor_flow() -> Column:
    """Flow a processor row is routed to by its process code, or NULL."""
    return (
        F.when(_true(process_code_in(INCOMING_EFT_CODES)), F.lit(INCOMING_EFT))
        .when(_true(process_code_in(INTERNAL_PAYMENT_CODES)), F.lit(INTERNAL_PAYMENTS))
        .when(_true(process_code_in(OUTGOING_EFT_CODES)), F.lit(OUTGOING_EFT))
    )


def unrouted_switch_log_reason(side: str) -> Column:
    """Why an approved switch-log row belongs to no flow (first reason that applies)."""
    bank = F.col("destination_bank")
    bin_ = extract_bin("destination_account")
    return (
        F.when(bank.isNull(), F.lit("NULL BANK"))
        .when(bin_.isNull(), F.lit("NULL ACCOUNT"))
        .when(_true((bank == OWN_BANK) & reference_is(TRANSFER_REFERENCE)), F.lit("TRANSFER WITH PAYMENT BIN"))
        .when(_true((bank == OWN_BANK) & reference_is(PAYMENT_REFERENCE)), F.lit("PAYMENT WITHOUT PAYMENT BIN"))
        .when(F.lit(side == "EBRV") & (bank != OWN_BANK), F.lit("OUTGOING REVERSAL WITH PAYMENT BIN"))
        .otherwise(F.lit("OTHER REFERENCE"))
    )
