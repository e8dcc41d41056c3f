SELECT h.uri, h.* EXCLUDE (uri), offer, costpermb FROM history_rows h LEFT JOIN offers o ON h.uri = o.uri
