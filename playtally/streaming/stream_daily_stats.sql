SELECT * FROM (${quarter_report})
