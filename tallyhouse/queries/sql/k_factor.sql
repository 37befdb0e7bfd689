SELECT conversions, active_users, k_factor_proxy FROM ${network_kpis}
