"""Globs of unwanted web pages by category: well-known sites, and words of hosts and paths."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Category:
    """Sites or top-level domains, parts of hosts, whole words and starts of host labels, and parts of paths."""

    sites: str
    parts: str
    words: str
    starts: str
    paths: str

    def globs(self) -> list[str]:
        found = [f"*.{s}{end}" for s in self.sites.split() for end in ("", "/**", ":**")]
        found += [f"*{p}**" for p in self.parts.split()]
        # The name of a site or a part of it, never its top-level domain alone.
        found += [f"*{before}{w}{after}**" for w in self.words.split() for before in ".-" for after in ".-"]
        found += [f"*.{s}**" for s in self.starts.split()]
        return found + [f"**/{p}**" for p in self.paths.split()]


CATEGORIES = {
    "gambling": Category(
        sites="bet365.com betfair.com betway.com bwin.com draftkings.com fanduel.com ladbrokes.com williamhill.com paddypower.com unibet.com "
              "stake.com bovada.lv betonline.ag pinnacle.com tipico.de tipico.com winamax.fr betclic.fr codere.es sportingbet.com casino bet poker",
        parts="casino 1xbet pokerstars partypoker onlinepoker freespins sportsbet sportwetten slotmachine slotonline jackpotcity apuestas-",
        words="bet bets betting bettingtips poker videopoker blackjack roulette baccarat jackpot jackpots slots gambling gamble bookmaker bookmakers "
              "sportsbook sportsbooks wetten gluecksspiel apuestas tragaperras tragamonedas bingo togel judi",
        starts="bet-on- free-bet",
        paths="online-casino casino-bonus casino-online free-spins/ sports-betting/ poker-online online-poker"),
    "adult": Category(
        sites="pornhub.com xvideos.com xnxx.com xhamster.com redtube.com youporn.com chaturbate.com onlyfans.com brazzers.com livejasmin.com "
              "stripchat.com spankbang.com tube8.com eporner.com rule34.xxx adultfriendfinder.com bongacams.com cam4.com motherless.com beeg.com xxx porn sex adult",
        parts="pornhub pornstar porntube pornvid freeporn hentai xvideo sexcam sexchat sexvideo camgirl livesex bigtits milfs erotikchat",
        words="porn porno pornos pornography sex sexo sexe sexy xxx nude nudes nudity escort escorts erotic erotik erotica erotique milf fetish "
              "bdsm webcamsex hardcore-sex stripper strippers nsfw",
        starts="adult-x adult-cam adult-chat adult-dating adult-friend adult-movie adult-porn adult-sex adult-toy adult-video adults-only",
        paths="porn/ porno/ xxx/ sex-videos free-porn nude-pics adult-videos live-sex"),
    "medicine": Category(
        sites="canadianpharmacy.com",
        parts="viagra levitra tramadol phentermine sildenafil tadalafil canadianpharm onlinepharmacy cheapmeds modafinil-",
        words="cialis xanax valium ambien pills dietpills kamagra oxycontin adderall",
        starts="cheap-med cheap-drug buy-med buy-drug no-prescription online-pharmacy weight-loss-pill",
        paths="buy-viagra buy-cialis cheap-viagra cheap-cialis buy-xanax buy-tramadol no-prescription online-pharmacy"),
    "spam": Category(
        sites="",
        parts="linkfarm link-farm buybacklinks buy-backlinks cheapreplica replicawatch getrichquick get-rich-quick makemoneyfast make-money-fast "
              "freegiftcard free-gift-card essaywriting-service paydayloan payday-loan",
        words="backlinks spammer spammers spamsite clickbait freeiphone replicas warez crackz keygen keygens",
        starts="spam- spamlink win-a-free- free-money free-followers buy-followers cheap-replica",
        paths="buy-backlinks payday-loan replica-watches make-money-fast get-rich-quick free-gift-card keygen/ warez/"),
    "trackers": Category(
        sites="doubleclick.net googlesyndication.com googleadservices.com googletagmanager.com google-analytics.com adnxs.com adsrvr.org criteo.com "
              "criteo.net taboola.com outbrain.com scorecardresearch.com quantserve.com rubiconproject.com pubmatic.com openx.net casalemedia.com "
              "amazon-adsystem.com moatads.com hotjar.com mixpanel.com bluekai.com demdex.net everesttech.net mathtag.com bidswitch.net smartadserver.com "
              "adform.net zedo.com popads.net popcash.net propellerads.com exoclick.com juicyads.com revcontent.com mgid.com chartbeat.net krxd.net",
        parts="adserver adservice adsystem adtracker adtracking clicktrack trackclick popunder bannerads",
        words="ads advert adverts adclick adclicks adnetwork adtech adx banners clicktracker webstats",
        starts="ad-server ad-track ad-click",
        paths="adserver/ adclick ad-click adframe tracking-pixel trackingpixel pixel.gif beacon.gif banner-ads/ pagead/"),
}
BLOCKED_GLOBS = tuple(dict.fromkeys(g for c in CATEGORIES.values() for g in c.globs()))
