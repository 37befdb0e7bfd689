"""Referral, rewards and fundraising analytics on Spark."""

__version__ = "0.1.0"
