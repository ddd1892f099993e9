"""Business rules for feature engineering: source codes, thresholds and lookback windows."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Source system code definitions and the lookback window for each feature."""

    # Filters that select membership status rows, and the two statuses the jobs use.
    membership_source: str = "core"
    membership_status_type: int = 1
    inactive_status: str = "Inactive"
    active_status: str = "Active"

    # A snapshot is complete when it has at least this percentage of the previous month's member count.
    # A run skips at most `max_months_back` incomplete snapshots when falling back to an earlier one.
    completeness_percent: int = 90
    max_months_back: int = 2

    # Window lengths, in calendar months.
    holdings_months: int = 12
    billing_months: int = 6
    exit_intent_months: int = 13
    plan_lag_months: int = 2
    maturity_horizon_months: int = 90

    # Profile values that mean "is a client" and "has an external credit alert".
    yes_spellings: tuple[str, ...] = ("Si", "SI", "si", "1")
    alert_prefix: str = "con alerta"

    # Raw ticket categories from the service desk, including one mis-encoded variant.
    request_categories: tuple[str, ...] = (
        "Solicitud",
        "Petición",
        "Petici¢n",
        "Derecho de Petición",
        "Solicitud Ente de control",
    )
    complaint_categories: tuple[str, ...] = (
        "Reclamo",
        "Queja",
        "Reclamos Riesgo Simple",
        "Reclamo Riesgo Priorizado",
        "Reclamo Riesgo Vital",
        "PQR Riesgo de Vida",
    )
    external_categories: tuple[str, ...] = (
        "Entes de Control",
        "Requerimientos Gubernamentales Y Judiciales",
    )
    not_applicable_category: str = "No Tiene / No Aplica"


DEFAULT_RULES = Rules()
