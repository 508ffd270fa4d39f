@scored@
