"""Readers and sinks of the loan book."""

from loanbook.sources.tables import (
    LoanTables,
    MissingColumnsError,
    read_applications,
    read_contract_exclusions,
    read_partner_summary,
    read_partner_terms,
    read_schedule,
    read_table,
)

__all__ = [
    "LoanTables",
    "MissingColumnsError",
    "read_applications",
    "read_contract_exclusions",
    "read_partner_summary",
    "read_partner_terms",
    "read_schedule",
    "read_table",
]
