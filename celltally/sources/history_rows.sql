SELECT * REPLACE (make_timestamp(epoch_us(eventdate)) AS eventdate) FROM cdr_history
