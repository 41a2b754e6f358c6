SELECT model, count(*) AS drive_days FROM drive_stats GROUP BY model
