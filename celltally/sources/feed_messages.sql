SELECT * REPLACE (make_timestamp(epoch_us(enqueuedtime)) AS enqueuedtime) FROM cdr_feed
