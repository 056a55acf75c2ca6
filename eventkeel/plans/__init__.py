"""Query plans: analytics answers, reports, audits and dashboard panels."""
