SELECT referral_id, first_purchase_at, school_linked_at, qualifying_action_at FROM ${fct_referral}
