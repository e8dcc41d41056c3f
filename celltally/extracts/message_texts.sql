SELECT partitionid, sequencenumber, try(decode(body)) AS json FROM feed_messages
