"""DataFrame operators over stored feeds: messages, watermarks, distinct counts, inactivity."""
