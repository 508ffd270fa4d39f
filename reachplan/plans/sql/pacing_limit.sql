@pacing@
