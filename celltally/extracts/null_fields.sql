SELECT partitionid, sequencenumber,
       concat_ws(
           ',',
           if(towerid IS NULL, 'towerId', NULL), if(eventdate IS NULL, 'eventDate', NULL),
           if(imei IS NULL, 'imei', NULL), if(fromnumber IS NULL, 'fromNumber', NULL),
           if(tonumber IS NULL, 'toNumber', NULL), if(billingtype IS NULL, 'billingType', NULL),
           if(duration IS NULL, 'duration', NULL), if(bytes IS NULL, 'bytes', NULL),
           if(protocol IS NULL, 'protocol', NULL), if(port IS NULL, 'port', NULL),
           if(uri IS NULL, 'uri', NULL), if(cost IS NULL, 'cost', NULL)
       ) AS null_fields
FROM feed_records
