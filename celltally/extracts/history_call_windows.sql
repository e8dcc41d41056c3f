SELECT * FROM history_windows
