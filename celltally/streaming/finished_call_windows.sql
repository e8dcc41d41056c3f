SELECT * FROM feed_windows QUALIFY window_from + INTERVAL 1200 SECOND <= max(last_call) OVER ()
