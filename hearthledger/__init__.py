"""Household-level giving analytics on Apache Spark."""

from hearthledger.plans.giving_model import GivingModel
from hearthledger.session import build_session
from hearthledger.settings import Settings
from hearthledger.sources.extracts import Sources
from hearthledger.sources.warehouse import Warehouse

__all__ = ["GivingModel", "Settings", "Sources", "Warehouse", "build_session"]
