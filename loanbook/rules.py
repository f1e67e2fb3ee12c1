"""Business code tables of the loan book.

The ledger, the application snapshot and the partner plan use opaque integer
and text codes.  Their meanings, and which values the report relies on, are
collected here so a deployment can override them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Code tables used by the report.

    Pay types (``paytype``): 12 principal, 13 and 22 interest, 14 balloon,
    16 penalty interest, 9 legal fee, 2 to 7 collection fees.
    Result flags (``resultflg``): 3 in a card-debit batch, 6 penalty waived
    (the whole term stops being overdue), 8 penalty not owed.
    Institutions (``fininstid``): 4, 5 and 6 form the in-house book, 7 is the
    partner bank.  Partner term status: ``ovd`` overdue, ``clear`` settled.
    """

    in_house_institutions: tuple[int, ...] = (4, 5, 6)
    partner_institution: int = 7
    principal: tuple[int, ...] = (12,)
    interest: tuple[int, ...] = (13, 22)
    balloon: tuple[int, ...] = (14,)
    penalty: tuple[int, ...] = (16,)
    legal_fee: tuple[int, ...] = (9,)
    collection_fee_low: int = 2
    collection_fee_high: int = 7
    card_batch_flag: int = 3
    waived_flag: int = 6
    not_owed_flag: int = 8
    overdue_status: str = "ovd"
    settled_status: str = "clear"


DEFAULT_RULES = Rules()
