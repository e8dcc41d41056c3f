SELECT h.uri, h.* EXCLUDE (uri), sitename, category FROM history_rows h LEFT JOIN websites w ON h.uri = w.uri
