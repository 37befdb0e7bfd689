WITH referrals AS ${newest_referrals}, app_events AS ${stream_event_dedup}, purchases AS ${newest_purchases}
SELECT * FROM ${fct_referral}
