@rechecked@
