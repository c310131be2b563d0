"""Statistical models of refunds: risk per order, reserve per month, and anomaly scores."""

from cuadre.models.refund_anomalies import refund_anomaly_scores
from cuadre.models.refund_reserve import refund_reserve_estimate
from cuadre.models.refund_risk import refund_risk_model

__all__ = [
    "refund_anomaly_scores",
    "refund_reserve_estimate",
    "refund_risk_model",
]
