SELECT * FROM history_rows LEFT JOIN subscribers ON fromnumber = subscribernumber
