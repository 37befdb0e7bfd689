"""Constants and business rules for the referral program."""

from datetime import datetime

# Event types emitted by the app.
INSTALL = "install"
APP_OPEN = "app_open"
INCENTIVE_VIEWED = "incentive_viewed"
SCAN_STARTED = "receipt_scan_started"
SCAN_COMPLETED = "receipt_scan_completed"
INVITE_SENT = "invite_sent"
REFERRAL_APPLIED = "referral_applied"
ONBOARDING_COMPLETE = "onboarding_complete"
SCHOOL_LINKED = "school_linked"
REWARD_AWARDED = "reward_awarded"
REWARD_REDEEMED = "reward_redeemed"

# Referral statuses after "sent".
CLICKED = "clicked"
CONVERTED = "converted"

# Reward types, one for each party in a conversion.
REFERRER_BONUS = "referrer_bonus"
REFERRED_BONUS = "referred_bonus"

# Value of a single award, in dollars.
REWARD_AMOUNT = 5.0

# A referral code must be applied within this many hours of the install.
APPLY_WITHIN_HOURS = 48

# An earned reward should be awarded within this many hours.
AWARD_WITHIN_HOURS = 48

# Burst threshold, in invites per referrer per calendar day.
BURST_INVITES = 8

# Reporting period, inclusive at both ends.
WINDOW_START = datetime(2024, 1, 1, 0, 0, 0)
WINDOW_END = datetime(2024, 6, 30, 23, 59, 59)

# Accounting close for the reporting period.
PERIOD_CLOSE = datetime(2024, 7, 1)
