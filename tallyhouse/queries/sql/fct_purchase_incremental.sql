WITH purchases AS ${newest_purchases} SELECT * FROM ${fct_purchase}
