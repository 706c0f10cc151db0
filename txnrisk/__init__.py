"""Payment-risk analytics on Spark: account profiles, fraud rules, alert handling and their evaluation."""

from txnrisk.config import InjectionSettings, RuleSettings

__all__ = ["InjectionSettings", "RuleSettings"]
