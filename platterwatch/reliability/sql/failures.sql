SELECT model, count(*) AS failures FROM drive_stats WHERE failure = 1 GROUP BY model
